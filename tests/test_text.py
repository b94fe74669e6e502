"""Word counts against reference SQL, and the rule tagger on sentences built here."""

from pyspark.sql import functions as F

from starloom.plans import text, text_sql
from tests.compare import check_against_sql, data_dir, duck
from tests.test_plans import plan


def test_word_count_matches_sql(spark):
    for folder in ["sf0.01", "odd"]:
        root = data_dir(folder)
        check_against_sql(text.word_count_job(spark, root), duck(root), text_sql.WORD_COUNT_SQL)


def test_word_count_keeps_case_and_edge_tokens(spark):
    posts = spark.createDataFrame([(1, " The the  cat "), (2, None), (3, "cat")], "doc_id int, text string")
    got = {r["word"]: r["count"] for r in text.word_count(posts).collect()}
    assert got == {"": 2, "The": 1, "the": 1, "cat": 2}


def test_rule_tagger_marks_proper_nouns_away_from_sentence_start(spark):
    posts = spark.createDataFrame([(1, "The band played in Lisbon and Porto. Then they slept quickly")], "doc_id int, text string")
    tags = text.annotate_posts(posts).select(F.inline("pos")).select("result", F.col("metadata")["word"].alias("w")).collect()
    tagged = {r["w"]: r["result"] for r in tags}
    assert tagged["Lisbon"] == "NNP" and tagged["Porto."] == "NNP"
    assert tagged["The"] == "DT" and tagged["Then"] == "RB" and tagged["quickly"] == "RB"
    assert len(tags) == 11
    counts = {r["word"]: r["count"] for r in text.proper_noun_counts(text.tag_tokens(posts)).collect()}
    assert counts == {"Lisbon": 1, "Porto": 1}


def test_posts_are_tagged_without_a_row_per_word(spark):
    rows = [(1, "The cat"), (2, None), (3, ""), (4, "In Lisbon."), (4, "They slept"), (4, None), (None, "No key")]
    posts = spark.createDataFrame(rows, "doc_id int, text string")
    tagged = text.annotate_posts(posts)
    assert "Generate" not in plan(tagged)
    by_word = text.annotate_posts(posts, tagger=text.rule_tag)  # regrouped per post
    assert sorted(map(str, tagged.collect())) == sorted(map(str, by_word.collect()))
