"""Test the general-purpose operators against brute-force implementations."""

import random
from fnmatch import fnmatchcase
from itertools import product

import pyarrow as pa
from pyspark.sql import Window
from pyspark.sql import functions as F

from tailback.operators.components import connected_components
from tailback.operators.joins import range_join
from tailback.operators.lookups import match_globs
from tailback.operators.ordered import add_window_columns, add_balanced_slices
from tests.support import assert_rows_equal, collect_row_counts


def create_df(spark, **columns):
    return spark.createDataFrame(pa.table(columns))


def test_sliced_window_matches_full_partition_window(spark):
    df = spark.range(500).selectExpr(
        "id", "pmod(hash(id), 3) AS key", "IF(id % 37 < 5, id, NULL) AS value"
    )
    value = F.col("value")
    key_window = Window.partitionBy("key").orderBy("id")
    expected_df = df.select(
        "*",
        F.coalesce(F.sum(value).over(key_window), F.lit(0)).alias("total"),
        F.last(value, True)
        .over(key_window.rowsBetween(Window.unboundedPreceding, -1))
        .alias("seen"),
    )
    actual_df = add_window_columns(
        df, ["key"], ["id"], F.expr("id DIV 7"), {"total": value}, {"seen": value}
    )
    assert collect_row_counts(actual_df) == collect_row_counts(expected_df)


def test_slices_are_ordered_and_balanced_despite_sequence_gaps(spark):
    df = spark.range(4000).selectExpr("IF(id < 3000, id, id * id * id * id) AS seq")
    slice_stats_df = (
        add_balanced_slices(df, "seq", 8)
        .groupBy("slice")
        .agg(F.min("seq"), F.max("seq"), F.count("*"))
    )
    bounds = [
        bound
        for _, min_seq, max_seq, _ in sorted(slice_stats_df.collect())
        for bound in (min_seq, max_seq)
    ]
    assert bounds == sorted(bounds)
    assert max(size for *_, size in slice_stats_df.collect()) < 650


def test_range_join_finds_every_covering_range(spark):
    rng, max_long = random.Random(0), 2**63 - 1
    ranges = [
        (start, start + rng.randrange(-2, 40))
        for start in rng.sample(range(-100, 100), 30)
    ]
    ranges += [(-max_long, max_long), (5, 10**15), (max_long - 1, max_long)]
    points = [*range(-110, 150), -max_long, max_long - 1, max_long]
    starts, ends = zip(*ranges, strict=True)
    joined_df = range_join(
        create_df(spark, point=points),
        create_df(spark, start=starts, stop=ends),
        "point",
        "start",
        "stop",
    )
    assert_rows_equal(
        joined_df,
        [
            (point, start, end)
            for point in points
            for start, end in ranges
            if start <= point < end
        ],
    )


def test_connected_components_handles_chain_and_star_graphs(spark):
    nodes = random.Random(0).sample(range(-5000, 5000), 900)
    components = [nodes[:400], nodes[400:402], nodes[402:]]
    edges = [
        *zip(nodes[:399], nodes[1:400]),
        tuple(components[1]),
        *[(nodes[402], node) for node in components[2]],
    ]
    src, dst = zip(*edges, strict=True)
    expected = [
        (node, min(component))
        for component in components
        for node in component
        if node != min(component)
    ]
    assert_rows_equal(connected_components(create_df(spark, a=src, b=dst)), expected)


def test_match_globs_agrees_with_brute_force_fnmatch(spark):
    tokens = ["4", "2", "*", "?", "[1-3]", "[47]"]
    globs = [
        "".join(glob) for length in range(4) for glob in product(tokens, repeat=length)
    ]
    texts = [
        "".join(text) for length in range(4) for text in product("427", repeat=length)
    ]
    matches_df = match_globs(
        create_df(spark, glob=globs), create_df(spark, text=texts), "glob", "text"
    )
    assert_rows_equal(
        matches_df,
        [(glob, text) for glob in globs for text in texts if fnmatchcase(text, glob)],
    )


def test_match_globs_treats_unsupported_syntax_as_literal(spark):
    literals = [
        "4.",
        "[4-2]",
        "[a]",
        "[]",
        "[4",
        "4]",
        "[^4]",
        "[4-]",
        "\\",
        "\\E",
        "4|2",
        "(4)",
        "4\n",
        "\U0001f697",
    ]
    globs = [*literals, "?", "[[3]]"]
    texts = [*literals, "42", "3", "a", "[3]"]
    matches_df = match_globs(
        create_df(spark, glob=globs), create_df(spark, text=texts), "glob", "text"
    )
    single_char_matches = [("?", text) for text in texts if len(text) == 1]
    assert_rows_equal(
        matches_df, [*zip(literals, literals), *single_char_matches, ("[[3]]", "[3]")]
    )
