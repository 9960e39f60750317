"""The pipeline's stages on small made-up tables with odd rows."""

import random
from collections import Counter

import pytest

import corpus_pipeline as pipeline
from spokeflow.llm.common import staged

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, kept string, score int, copies int, size int"


def prose(seed, n=60):
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("aeilnorst", k=draw.randint(2, 7))) for _ in range(n))


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("tables"))
    spark.createDataFrame([(i, 1, 0) for i in range(30)], "doc_id long, quality int, toxic int").write.parquet(
        f"{path}/labels.parquet")
    return path


@pytest.fixture(scope="module")
def docs(spark):
    """Extra columns carry names that the operators use; some ids stand for two texts."""
    row = lambda i, text, source="s": (i, text, "en", source, 1, "mine", i, 7, 9)
    rows = [row(i, prose(i), f"s{i % 2}") for i in range(30)]
    rows += [row(40 + i, prose(i)) for i in range(3)] + [row(i, prose(100 + i), None) for i in range(5)]
    rows += [row(50, None), row(51, ""), row(52, "x y " * 40)]
    return spark.createDataFrame(rows, SCHEMA)


def stage(name):
    return dict(pipeline.STAGES)[name]


def rows_of(df):
    return Counter(map(tuple, df.collect()))


@pytest.mark.parametrize("name", [name for name, _ in pipeline.STAGES[:-1]])
def test_stages_return_rows_of_their_input(spark, docs, folder, name):
    kept = stage(name)(spark, docs, folder)
    assert kept.columns == docs.columns
    assert set(rows_of(kept)) <= set(rows_of(docs))
    assert stage(name)(spark, docs.limit(0), folder).count() == 0


def test_quality_rules_keep_prose_and_drop_junk(spark, docs, folder):
    kept = {r["text"] for r in stage("quality rules")(spark, docs, folder).collect()}
    assert {prose(i) for i in range(30)} <= kept and not {None, "", "x y " * 40} & kept


def test_one_row_of_each_text_stays(spark, docs, folder):
    kept = stage("exact dedup")(spark, docs, folder).collect()
    assert sorted(r["text"] or "" for r in kept) == sorted({r["text"] or "" for r in docs.collect()})
    assert {r["doc_id"] for r in kept if r["text"] in (prose(0), prose(1), prose(2))} == {40, 41, 42}


def test_one_document_of_each_group_of_near_copies_stays(spark, docs, folder):
    near = docs.limit(1).selectExpr("99 AS doc_id", "concat(text, ' end') AS text", *docs.columns[2:])
    kept = [r["doc_id"] for r in stage("n-gram Jaccard join")(spark, docs.unionByName(near), folder).collect()]
    assert 99 not in kept and 40 not in kept and kept.count(0) >= 1


def test_mixing_takes_each_row_by_itself(spark, docs, folder):
    """Two texts under one doc_id are two documents."""
    from spokeflow.llm import mixing

    numbered = docs.selectExpr("text", "source", "monotonically_increasing_id() AS row")
    wanted = sum(r["copies"] for r in mixing.mix(numbered, keys=("row",)).collect())
    assert sum(rows_of(stage("mixing sources")(spark, docs, folder)).values()) == wanted


def test_packing_places_every_token(spark, docs, folder):
    packed = stage("best-fit packing")(spark, docs, folder)
    assert packed.where("piece = 0").count() == docs.count()
    assert stage("best-fit packing")(spark, docs.limit(0), folder).count() == 0


def test_texts_between_stages_are_stored_with_a_dense_compression(spark):
    files = staged(spark.range(3), "numbers").inputFiles()
    assert files and all(".zstd." in file for file in files)
