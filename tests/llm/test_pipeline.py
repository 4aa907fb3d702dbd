"""The stages from raw documents to packed sequences, on documents made up so that each stage has some to drop."""

import random

import pytest

import corpus_pipeline

DOCS = "doc_id long, text string, lang string, text_hash int, component_id string"


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    folder = tmp_path_factory.mktemp("tables")
    draw = random.Random(3)
    vocabulary = ["".join(draw.choice("aeioulmnrst") for _ in range(draw.randint(3, 8))) for _ in range(3000)]

    def prose(words):
        return " ".join(draw.choice(vocabulary) for _ in range(words))

    texts = {i: prose(60) for i in range(600)}
    for i in range(0, 600, 5):
        texts[i] += " idiot"  # mild made-up insult, labelled as toxic
    long = prose(2500)
    passage = prose(40)
    texts |= {
        1000: texts[1], 1001: texts[1],  # copies: the largest id stays
        1002: long, 1003: long + " end",  # near copies: the smallest id stays
        1004: f"{prose(20)} {passage} {prose(20)}",  # holds a benchmark passage
        1005: None, 1006: "", 1007: None,
        1008: texts[2] + " 1d10t",
    }
    rows = [(i, text, "en", 0, "clash") for i, text in texts.items()]
    rows += [rows[3], (None, prose(50), None, None, None), (None, prose(50), None, None, None), (7, prose(50), "en", 0, "")]
    spark.createDataFrame(rows, DOCS).write.parquet(str(folder / "documents.parquet"))
    labels = [(i, int(i % 5 == 0)) for i in range(600)]
    spark.createDataFrame(labels, "doc_id long, toxic int").write.parquet(str(folder / "labels.parquet"))
    spark.createDataFrame([(1, passage)], "item_id long, text string").write.parquet(str(folder / "benchmark.parquet"))
    return str(folder)


def test_each_stage_drops_its_documents_only(spark, tables):
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    everything = {row.doc_id for row in docs.collect()}
    toxic = {*range(0, 600, 5), 1008}
    # A null text counts as empty, so one of the three without words stays.
    dropped = [toxic, {1, 1000, 1005, 1006}, {1003}, {1004}]
    expected = everything
    for (name, stage), gone in zip(corpus_pipeline.STAGES, dropped):
        kept = stage(spark, docs, tables)
        assert kept.columns == docs.columns, name
        docs = corpus_pipeline.stored(kept, "test")
        expected = expected - gone
        found = [row.doc_id for row in docs.collect()]
        assert set(found) == expected, (name, set(found) ^ expected)
        assert found.count(None) == 2 and found.count(7) == 2 and found.count(3) <= 2, name
    packed = corpus_pipeline.run(spark, tables)
    assert {row.doc_id for row in packed.collect()} == expected


def test_no_documents(spark, tables, tmp_path):
    for name in ("documents", "labels", "benchmark"):
        spark.read.parquet(f"{tables}/{name}.parquet").limit(0).write.parquet(str(tmp_path / f"{name}.parquet"))
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
