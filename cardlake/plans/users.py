"""The user table: sign-up batches inserted with insert-or-ignore, updates by email, and lookups.

``app_users`` holds batch 0 (the initial table) and later batches 1..N; within
a batch ``seq`` gives the arrival order. Emails compare exactly (case-sensitive).
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cardlake.operators.maintenance import first_per_key, flag_existing, insert_or_ignore, update_rows


def initial_users(app_users: DataFrame) -> DataFrame:
    """Batch 0, one row per email, the lowest seq winning."""
    return first_per_key(app_users.where(F.col("batch") == 0), "email", ["seq"])


def later_batches(app_users: DataFrame) -> DataFrame:
    return app_users.where(F.col("batch") >= 1)


def insert_users_ignore(app_users: DataFrame) -> DataFrame:
    """The table after inserting every later batch in (batch, seq) order, unseen emails only."""
    table = insert_or_ignore(initial_users(app_users), later_batches(app_users), "email", ["batch", "seq"])
    return table.select("email", "name", "password", "batch")


def update_user_rows(app_users: DataFrame) -> DataFrame:
    """Initial users after applying later rows as updates by email (last in batch, seq order wins)."""
    updated = update_rows(initial_users(app_users).select("email", "name", "password"), "email",
                          later_batches(app_users), ["name", "password"], ["batch", "seq"])
    return updated.select("email", "name", "password", "matched", "changed")


def flag_existing_users(app_users: DataFrame) -> DataFrame:
    """For every later row, whether an initial user has the same email and password."""
    flagged = flag_existing(later_batches(app_users).select("batch", "seq", "email", "password"),
                            initial_users(app_users), ["email", "password"], "user_exists")
    return flagged.select("batch", "seq", "email", "user_exists")


def user_directory(app_users: DataFrame, name: str | None = None) -> DataFrame:
    """Users with their names (never passwords); with ``name``, the first such user by email."""
    listing = insert_users_ignore(app_users).select("email", "name")
    if name is None:
        return listing
    return listing.where(F.col("name") == name).orderBy("email").limit(1)


# Reference SQL (DuckDB).
_INITIAL = """initial AS (SELECT * FROM app_users WHERE batch = 0
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY seq) = 1)"""
INSERT_USERS_IGNORE_SQL = f"""WITH {_INITIAL},
later AS (SELECT * FROM app_users WHERE batch >= 1 AND email NOT IN (SELECT email FROM initial)
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY batch, seq) = 1)
SELECT email, name, password, batch FROM initial UNION ALL SELECT email, name, password, batch FROM later"""
UPDATE_USER_ROWS_SQL = f"""WITH {_INITIAL},
last AS (SELECT * FROM app_users WHERE batch >= 1
    QUALIFY row_number() OVER (PARTITION BY email ORDER BY batch DESC, seq DESC) = 1)
SELECT i.email,
       CASE WHEN l.email IS NOT NULL THEN l.name ELSE i.name END AS name,
       CASE WHEN l.email IS NOT NULL THEN l.password ELSE i.password END AS password,
       l.email IS NOT NULL AS matched,
       l.email IS NOT NULL AND (l.name IS DISTINCT FROM i.name OR l.password IS DISTINCT FROM i.password) AS changed
FROM initial i LEFT JOIN last l ON i.email = l.email"""
FLAG_EXISTING_USERS_SQL = f"""WITH {_INITIAL}
SELECT p.batch, p.seq, p.email,
       EXISTS (SELECT 1 FROM initial i WHERE i.email = p.email AND i.password = p.password) AS user_exists
FROM app_users p WHERE p.batch >= 1"""
USER_DIRECTORY_SQL = f"SELECT email, name FROM ({INSERT_USERS_IGNORE_SQL})"
