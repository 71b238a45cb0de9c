"""XML catalogue operators and array arithmetic on small made-up inputs."""

import numpy as np


from cardlake.functions import arrays
from cardlake.plans import embeddings

# A made-up catalogue with a comment, CDATA, an entity, a missing year and attributes in both quote styles.
DOC = """<collection>
  <!-- <movie favorite="False" title="commented out"> -->
  <genre category="Drama">
    <decade years="1990s">
      <movie favorite='True' title="A &amp; B">
        <format multiple="Yes">DVD,VHS</format>
        <year> 1992 </year>
        <rating>PG</rating>
        <description>
          Line one.
          Line two <![CDATA[<b>bold</b>]]>
        </description>
      </movie>
      <movie title="Second" favorite="False">
        <format multiple="yes">DVD</format>
        <rating>R</rating>
        <description>x</description>
      </movie>
    </decade>
  </genre>
  <genre category="Comedy"><decade years="2000s">
      <movie favorite="False" title="Third"><format multiple="No">Online</format><year>2001</year>
      <rating>G</rating><description>y</description></movie>
  </decade></genre>
</collection>"""


def docs(spark):
    return spark.createDataFrame([(1, DOC), (2, "<collection/>")], "doc_id long, xml string")


def test_elementwise_and_dot_match_numpy(spark):
    a, b = [1.0, 2.0, -3.0, 0.5], [2.0, 0.0, 4.0, -1.0]
    df = spark.createDataFrame([(a, b), ([1.0], [1.0, 2.0]), (None, b)], "a array<double>, b array<double>")
    rows = df.select(*[arrays.array_elementwise("a", "b", op).alias(op) for op in ["add", "sub", "mul", "div"]],
                     arrays.array_dot("a", "b").alias("dot")).collect()
    x, y = np.array(a), np.array(b)
    assert rows[0]["add"] == list(x + y) and rows[0]["sub"] == list(x - y) and rows[0]["mul"] == list(x * y)
    assert rows[0]["div"] == [0.5, None, -0.75, -0.5]
    assert rows[0]["dot"] == float(x @ y)
    assert rows[1]["add"] is None and rows[1]["dot"] is None and rows[2]["add"] is None


def test_matrix_views_match_numpy(spark):
    flat = [float(i) for i in range(64)]
    df = spark.createDataFrame([(0, flat, 1), (1, flat[:10], 0), (2, None, 0)],
                               "vec_id long, embedding array<float>, label int")
    rows = {r.vec_id: r for r in embeddings.embedding_matrix_views(df).collect()}
    m = np.array(flat).reshape(8, 8)
    r = rows[0]
    assert (r.first, r.last) == (m[0, 0], m[-1, -1])
    assert r.row2 == list(m[2]) and r.step2 == list(m[0, ::2]) and r.diagonal == list(np.diag(m))
    assert r.total == m.sum() and r.doubled_total == (m * 2).sum()
    assert rows[1].first is None and rows[2].total is None


def test_slices_gather_and_shape(spark):
    df = spark.createDataFrame([([[1, 2, 3], [4, 5, 6]],)], "m array<array<int>>")
    got = df.select(arrays.array_slice("m", (None, None, 1), (1, None, 1)).alias("s"),
                    arrays.array_gather("m", [0, 1], [2, 0]).alias("g"),
                    arrays.array_at("m", -1, -1).alias("last"), arrays.array_at("m", 5, 0).alias("out"),
                    arrays.array_total("m", depth=2).alias("t")).first()
    assert got.s == [[2, 3], [5, 6]] and got.g == [3, 4] and got.last == 6 and got.out is None and got.t == 21
    assert arrays.array_rank(df.schema["m"].dataType) == 2 and arrays.element_type(df.schema["m"].dataType) == "int"
    full = spark.range(1).select(arrays.array_full([2, 3], 0.0).alias("z")).first().z
    assert full == [[0.0] * 3] * 2


def test_slices_equal_those_of_python(spark):
    values = list(range(6))
    cuts = [(None, None, -1), (4, 1, -2), (-2, None, -1), (None, -3, -1), (9, -9, -4), (-9, 9, 4), (-4, -1, 2), (3, 1, 1)]
    df = spark.createDataFrame([(values,)], "v array<int>")
    got = df.select(*(arrays.array_slice("v", cut).alias(f"s{i}") for i, cut in enumerate(cuts))).first()
    assert list(got) == [values[slice(*cut)] for cut in cuts]


def test_pairs_follow_vec_id_order(spark):
    df = spark.createDataFrame([(5, [1.0, 2.0], 0), (2, [1.0, 1.0], 0), (9, [1.0], 0)],
                               "vec_id long, embedding array<float>, label int")
    rows = {r.vec_id: r for r in embeddings.embedding_pair_arithmetic(df).collect()}
    assert set(rows) == {2, 5} and rows[2].next_vec_id == 5 and rows[2].dot == 3.0 and rows[5].dot is None
    shape = {r.vec_id: (r.length, r.null_elements) for r in embeddings.embedding_shape(df).collect()}
    assert shape == {5: (2, 0), 2: (2, 0), 9: (1, 0)}

