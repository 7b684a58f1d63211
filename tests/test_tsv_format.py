"""The dump dialect on disk: reading edge cases, writing, and round trips."""

import pytest
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F
from pyspark.sql import types as T

from screenstats.functions import transforms as tf
from screenstats.sinks.tsv import export_report, write_tsv
from screenstats.sources.tsv import scan_tsv

SCHEMA = T.StructType(
    [T.StructField("k", T.StringType(), False), T.StructField("v", T.StringType()), T.StructField("n", T.IntegerType())]
)


def write_lines(path, lines):
    path.write_text("k\tv\tn\n" + "\n".join(lines) + "\n", encoding="utf-8")
    return str(path)


def test_reading_edge_cases(spark, tmp_path):
    # malformed lines made up for the test: bad numbers, short and long rows
    path = write_lines(
        tmp_path / "x.tsv",
        ["a\t\\N\t1", "b\t\t2", 'd\t"q"\t4', "e\tok\tbad", "f\tshort", "g\tlong\t5\textra", "\\N\tnullkey\t6"],
    )
    got = {r.k: (r.v, r.n) for r in scan_tsv(spark, SCHEMA, path).collect()}
    assert got == {
        "a": (None, 1),
        "b": (None, 2),
        "d": ("q", 4),
        "e": ("ok", None),
        "f": ("short", None),
        "g": ("long", 5),
        None: ("nullkey", 6),
    }


def test_unclosed_quote_swallows_the_next_field(spark, tmp_path):
    # an unbalanced quote made up for the test
    path = write_lines(tmp_path / "q.tsv", ['c\t"open\t3'])
    assert [tuple(r) for r in scan_tsv(spark, SCHEMA, path).collect()] == [("c", "open\t3", None)]
    assert [tuple(r) for r in scan_tsv(spark, SCHEMA, path, unquoted=True).collect()] == [("c", '"open', 3)]


def test_writer_dialect(spark, tmp_path):
    rows = [("n", None, 1), ("e", "", 2), ("p", " pad ", 3), ("q", 'say "x"', 4), ("t", "t\tb", 5)]
    out = str(tmp_path / "w")
    write_tsv(spark.createDataFrame(rows, SCHEMA), out)
    back = {r.k: r.v for r in scan_tsv(spark, SCHEMA, out).collect()}
    assert back == {"n": None, "e": "", "p": "pad", "q": 'say "x"', "t": "t\tb"}
    text = "".join(p.read_text() for p in sorted((tmp_path / "w").glob("part-*")))
    assert "n\t\\N\t1" in text and '"say \\"x\\""' in text


def test_list_and_flag_transforms(spark):
    df = spark.createDataFrame([("a,,b,",), ("",), (None,)], "s string")
    split = [r.s for r in tf.split_lists(df, "s").collect()]
    assert split == [["a", "", "b", ""], [""], None]
    arrays = spark.createDataFrame([(["a", None, "b"],), ([],), (None,)], "s array<string>")
    assert [r.s for r in tf.join_lists(arrays, "s").collect()] == ["a,b", "", None]
    flags = spark.createDataFrame([(0,), (1,), (2,), (2019,), (None,)], "f int")
    decoded = tf.decode_flags(flags, "f")
    assert [r.f for r in decoded.collect()] == [False, True, True, True, None]
    assert [r.f for r in tf.encode_flags(decoded, "f").collect()] == [0, 1, 1, 1, None]


def test_renames_and_null_handling(spark):
    df = spark.createDataFrame([(1, None, "x")], "titleID int, isAdult boolean, primaryName string")
    assert tf.snake_case_columns(df).columns == ["title_i_d", "is_adult", "primary_name"]
    snake = spark.createDataFrame([(1,)], "title_ID int")
    assert tf.camel_case_columns(snake).columns == ["titleId"]
    assert tf.drop_columns(df, ["isAdult", "missing"]).columns == ["titleID", "primaryName"]
    assert tf.fill_defaults(df, {"isAdult": False}).first().isAdult is False
    assert tf.fill_defaults(df, {"primaryName": "y", "isAdult": True}).first().isAdult is True
    assert tf.require_values(df, ["isAdult"]).count() == 0
    with pytest.raises(Exception):
        tf.require_values(df, ["missing"]).count()


@pytest.mark.parametrize(
    "spec_name",
    ["title_basics", "title_ratings", "name_basics", "title_principals", "title_crew", "title_episode", "title_akas"],
)
def test_save_and_read_back(spark, data_dir, tmp_path, spec_name):
    from screenstats.sinks.tsv import encode, save_table
    from screenstats.sources.schema import BY_NAME
    from screenstats.sources.tsv import load_table, read_dump

    spec = BY_NAME[spec_name]
    loaded = load_table(spark, spec, f"{data_dir}/odd/{spec_name}.parquet", fmt="parquet")
    out = str(tmp_path / spec_name)
    handed = save_table(loaded, spec, out)
    assert handed.count() == loaded.count()
    # the file holds the handed rows with whole string values trimmed
    expected = encode(loaded, spec)
    expected = expected.select(*[F.trim(c).alias(c) if t == "string" else F.col(c) for c, t in expected.dtypes])
    back = read_dump(spark, spec, out)
    assert expected.exceptAll(back).count() == 0 and back.exceptAll(expected).count() == 0


def test_export_of_an_empty_answer_has_a_header(spark, tmp_path):
    empty = spark.createDataFrame([], "genre string, num_titles bigint")
    path = export_report(empty, str(tmp_path), "task.0")
    assert open(path, encoding="utf-8").read().splitlines()[0] == "genre\tnum_titles"


texts = st.text(alphabet=st.sampled_from(list("ab ,\t\"é")), max_size=8)


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), texts), min_size=1, max_size=20))
def test_split_then_join_gives_the_text_back(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "s string")
    back = [r.s for r in tf.join_lists(tf.split_lists(df, "s"), "s").collect()]
    assert back == values


@settings(max_examples=10, deadline=None, suppress_health_check=[HealthCheck.function_scoped_fixture])
@given(st.lists(st.one_of(st.none(), st.integers(-5, 5)), min_size=1, max_size=20))
def test_flags_decode_then_encode(spark, values):
    df = spark.createDataFrame([(v,) for v in values], "f int")
    back = [r.f for r in tf.encode_flags(tf.decode_flags(df, "f"), "f").collect()]
    assert back == [None if v is None else int(v != 0) for v in values]
