"""Labelling by bulk requests, with a model made up for the test."""

from pyspark.sql import functions as F

from voclens.operators.bulk_labelling import BulkLabeller

GOOD = '{"sentiment": "mixed", "category": "bug", "issue_summary": "s", "urgency": "low"}'


def test_rounds(spark, scratch):
    asked = []

    def model(requests, number):
        """Id n gets a valid reply in round n; 8 gets an empty one, 9 none at all and 7 a null one."""
        rows = spark.read.schema("id long, prompt string").json(requests)
        asked.append({r["id"] for r in rows.collect()})
        assert all('"""text' in r["prompt"] for r in rows.collect())
        reply = F.when(F.col("id") == number, GOOD).when(F.col("id") == 7, None).otherwise("")
        return rows.where("id <> 9").orderBy(F.desc("id")).select("id", reply.alias("reply"))

    labeller = BulkLabeller(model, f"{scratch}/bulk", requests_per_file=2)
    rows = spark.createDataFrame([(i, "text") for i in (1, 2, 3, 7, 8, 9)], "id long, text string")
    assert sorted((r["id"], r["urgency"]) for r in labeller(rows).collect()) == [(1, "low"), (2, "low"), (3, "low")]
    assert asked == [{1, 2, 3, 7, 8, 9}, {2, 3, 7, 8, 9}, {3, 7, 8, 9}]
    assert [tuple(r) for r in labeller.rounds(spark).collect()] == [(1, 6, 1, 3, 2), (2, 5, 1, 2, 2), (3, 4, 1, 1, 2)]

    assert [r["id"] for r in labeller(rows.where("id = 1")).collect()] == [1]
    assert [tuple(r) for r in labeller.rounds(spark).collect()] == [(1, 1, 1, 0, 0), (2, 0, 0, 0, 0), (3, 0, 0, 0, 0)]
    assert labeller(rows.limit(0)).collect() == []


def test_only_prompts_to_send_again_are_kept(spark, scratch):
    # Replies made up for the test.
    model = lambda requests, number: spark.createDataFrame([(1, GOOD), (2, "")], "id long, reply string")
    BulkLabeller(model, f"{scratch}/bulk")(spark.createDataFrame([(1, "text"), (2, "text")], "id long, text string"))
    kept = spark.read.parquet(f"{scratch}/bulk/*/round-1/outcomes").where("prompt is not null")
    assert [r["id"] for r in kept.collect()] == [2]
