import numpy as np

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def stages(spark, docs, tmp_path):
    out = []
    for i, (_, stage) in enumerate(corpus_pipeline.STAGES):
        stage(spark, docs, "").write.parquet(f"{tmp_path}/{i}")
        docs = spark.read.parquet(f"{tmp_path}/{i}")
        out.append(docs)
    return out


def test_what_each_stage_does(spark, tmp_path):
    prose = [" ".join(f"w{i}x{j}a" for j in range(60)) for i in range(30)]
    rows = [(i, text, "en", None, 0) for i, text in enumerate(prose)]
    near = prose[3].replace("w3x7a", "other")
    rows += [(100, None, "en", "s", 0), (101, " 12 ", "en", "s", 0), (102, prose[5], "en", "s", 0), (103, near, None, "s", 0),
             (104, f"{prose[6]}\nand one line of its own, in this document alone", "en", "s", 0),
             # A made-up password.
             (105, "password = abcdefgh12345 " + " ".join(f"z{j}" for j in range(40)), "en", "s", 0)]
    found = stages(spark, spark.createDataFrame(rows, COLUMNS), tmp_path)
    kept = [{r.doc_id: r for r in df.collect()} for df in found[:4]]
    assert all(df.columns == ["doc_id", "text", "lang", "source", "n_chars"] for df in found[:4])
    assert {*range(30), 102, 103, 104, 105} == kept[0].keys() and kept[0][103].lang == "en"
    assert {*range(30), 103, 104, 105} == kept[1].keys() and kept[1][104].text.startswith("and one line")
    assert {*range(30), 104, 105} == kept[2].keys()
    assert kept[3].keys() == kept[2].keys() and kept[3][105].text.startswith("password = [SECRET] z0")
    assert all(r.n_chars == len(r.text) for r in kept[3].values())
    assert {r.doc_id for r in found[4].collect()} == kept[3].keys()


def test_own_columns_survive_all_stages(spark, tmp_path):
    own = ["language", "language_score", "rejected", "n_lines", "n_dropped", "secrets", "links", "kept"]
    rows = [(i, " ".join(f"w{i}x{j}a" for j in range(60)), "en", None, 0, *(f"{c}{i}" for c in own)) for i in range(20)]
    docs = spark.createDataFrame(rows, COLUMNS + "".join(f", {c} string" for c in own))
    for df in stages(spark, docs, tmp_path)[:4]:
        assert df.columns == docs.columns and df.count() == 20
        assert all(r[c] == f"{c}{r.doc_id}" for r in df.collect() for c in own)


def test_no_documents(spark, tmp_path):
    assert all(df.count() == 0 for df in stages(spark, spark.createDataFrame([], COLUMNS), tmp_path))


def test_whole_table(spark, data_dir):
    pieces = corpus_pipeline.run(spark, f"{data_dir}/sf0.001").collect()
    assert all(len(np.frombuffer(p.ids, "<u4")) == p.length for p in pieces)
    assert 0 < len({p.doc_id for p in pieces}) <= 200
