"""Generic operators on the shared star-schema tables, compared with DuckDB."""

import pytest
from pyspark.sql import functions as F

from laneway.functions.text import space_tokens
from laneway.operators import aggregate, window
from oracle import assert_same, duck


@pytest.fixture(scope="module")
def con(sf_mid):
    return duck(sf_mid)


def _t(spark, d, name):
    return spark.read.parquet(f"{d}/{name}.parquet")


def test_new_users_on_orders(spark, sf_mid, con):
    o = _t(spark, sf_mid, "orders").select("o_custkey", F.to_date("o_orderdate").alias("day"))
    assert_same(aggregate.new_users_per_day(o, "o_custkey", "day"), con, """
        SELECT first_day, COUNT(*) AS new_users
        FROM (SELECT o_custkey, MIN(CAST(o_orderdate AS DATE)) AS first_day FROM orders GROUP BY o_custkey)
        GROUP BY first_day""")


def test_sum_count_and_describe_on_lineitem(spark, sf_mid, con):
    li = _t(spark, sf_mid, "lineitem")
    assert_same(aggregate.sum_by_keys(li, ["l_returnflag", "l_linestatus"], "l_quantity", "q", "n"), con, """
        SELECT l_returnflag, l_linestatus, SUM(l_quantity) AS q, COUNT(*) AS n FROM lineitem GROUP BY ALL""")
    assert_same(aggregate.describe_columns(li, ["l_quantity", "l_discount"]), con, """
        SELECT 'l_quantity', COUNT(l_quantity), AVG(l_quantity), STDDEV_SAMP(l_quantity), MIN(l_quantity), MAX(l_quantity) FROM lineitem
        UNION ALL
        SELECT 'l_discount', COUNT(l_discount), AVG(l_discount), STDDEV_SAMP(l_discount), MIN(l_discount), MAX(l_discount) FROM lineitem""")
    t = aggregate.global_aggregate(li, "l_quantity")
    assert_same(t, con, "SELECT COUNT(*), SUM(l_quantity), MAX(l_quantity), COUNT(*) = 0 FROM lineitem")


def test_top_k_per_group_on_orders(spark, sf_mid, con):
    o = _t(spark, sf_mid, "orders")
    ranked = o.withColumn("rank", window.rank_within(["o_orderpriority"], [F.col("o_totalprice").desc(), F.col("o_orderkey")]))
    got = ranked.where("rank <= 3").select("o_orderpriority", "rank", "o_orderkey")
    assert_same(got, con, """
        SELECT o_orderpriority, r, o_orderkey FROM (
          SELECT *, row_number() OVER (PARTITION BY o_orderpriority ORDER BY o_totalprice DESC, o_orderkey) AS r FROM orders)
        WHERE r <= 3""")


def test_word_count_on_documents(spark, sf_mid, con):
    d = _t(spark, sf_mid, "documents")
    got = aggregate.word_count(d.select(F.explode(space_tokens("text")).alias("token")), "token")
    assert_same(got, con, """
        SELECT token, COUNT(*) FROM (
          SELECT unnest(CASE WHEN text = '' THEN [''] WHEN rtrim(text, ' ') = '' THEN []::VARCHAR[]
                             ELSE string_split(rtrim(text, ' '), ' ') END) AS token FROM documents WHERE text IS NOT NULL)
        GROUP BY token""")
