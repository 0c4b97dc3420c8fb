from pathlib import Path

from pyspark.sql import functions as F

from barhouse.llm.bloom import apply_bloom_filter
from barhouse.llm.exact_dedup import mark_copies
from barhouse.llm.tables import materialize, workspace
from tests.support import settings


def test_workspace_deletes_temporary_tables_and_preserves_retained_ones(spark):
    with workspace(spark) as retain:
        temp_df = materialize(spark.range(3))
        retained_df = retain(temp_df)
    assert not any(
        Path(path.removeprefix("file://")).exists() for path in temp_df.inputFiles()
    )
    assert retained_df.count() == 3


def test_materialize_enables_shuffle_cleanup_unless_set_by_session(spark):
    conf_key = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    with settings({conf_key: "false"}):
        materialize(spark.range(1))
        assert spark.conf.get(conf_key) == "false"
    materialize(spark.range(1))
    assert spark.conf.get(conf_key) == "true"


def test_join_to_materialized_table_splits_partition_skewed_by_duplicates(
    spark, capsys
):
    skewed_id = F.when(F.col("id") % 3 > 0, F.col("id") % 9000).otherwise(0)
    docs_df = spark.range(60_000).select(
        skewed_id.alias("doc_id"), skewed_id.cast("string").alias("text")
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "16k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "1.1",
    }
    with settings(skew_join_conf):
        marked_df = mark_copies(docs_df)
        assert sum(row.kept for row in marked_df.collect()) == 6001
    marked_df.explain()
    assert "skew=true" in capsys.readouterr().out


def test_bloom_filter_has_no_false_negatives_and_few_false_positives_unless_saturated(
    spark,
):
    candidates_df = spark.range(50_000)
    members_df = spark.range(2_000)
    filtered_df = apply_bloom_filter(candidates_df, members_df, "id")
    assert (
        filtered_df.filter("id < 2000").count() == 2_000 and filtered_df.count() < 2_500
    )
    assert (
        apply_bloom_filter(candidates_df, members_df, "id", max_words=1).count()
        == 50_000
    )
