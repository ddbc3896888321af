from footfall.llm.line_dedup import dedup_lines

BLANK = " \t\n\x0b\x0c\r"


def ascii_lower(s):
    return "".join(chr(ord(c) + 32) if "A" <= c <= "Z" else c for c in s)


def expected(rows):
    """Every line against every document."""
    first = {}
    for i, t in rows:
        if i is None:
            continue
        for line in (t or "").split("\n"):
            k = ascii_lower(line.strip(BLANK))
            if len(k) >= 10:
                first[k] = min(first.get(k, i), i)
    out = []
    for i, t in rows:
        lines = (t or "").split("\n")
        keep = [x for x in lines
                if i is None or (k := ascii_lower(x.strip(BLANK))) not in first or first[k] >= i]
        out.append((i, len(lines), len(lines) - len(keep), "\n".join(keep)))
    return sorted(out, key=str)


def run(spark, rows, schema="doc_id long, text string"):
    out = dedup_lines(spark.createDataFrame(rows, schema))
    return sorted([(r.doc_id, r.n_lines, r.n_dropped, r.text) for r in out.collect()], key=str)


def test_lines_of_odd_documents(spark):
    common = "A line that every document holds"
    rows = [
        (5, f"{common}\nonly here, nothing else\n{common}"), (3, f"  {common.upper()}\t\r\nshort\nshort"),
        (9, None), (8, ""), (7, "\n\n"), (6, f"{common}\n" * 200 + "tail of a long one"), (None, common),
        (4, "Éclair is not éclair\nshort"), (2, "éclair is not éclair\n\x0bÉCLAIR is not éclair"),
        (1, "123456789\n1234567890"), (10, "123456789\n1234567890 \n1234567890"),
    ]
    assert run(spark, rows) == expected(rows)


def test_repeated_rows_under_one_id_are_one_document(spark):
    rows = [(1, "the very same line"), (1, "the very same line"), (2, "other words first\nthe very same line"),
            (2, "the very same line\nother words later")]
    assert run(spark, rows) == expected(rows)


def test_empty_table_and_clashing_columns(spark):
    assert run(spark, []) == []
    df = spark.createDataFrame([(1, "a common long line", 7, "x"), (2, "a common long line", 8, "y")],
                               "doc_id long, text string, doc long, first string")
    assert [(r.text, r.doc, r.first) for r in dedup_lines(df).orderBy("doc_id").collect()] == [
        ("a common long line", 7, "x"), ("", 8, "y")]


def test_all_documents_of_a_table(spark, data_dir):
    docs = spark.read.parquet(f"{data_dir}/sf0.001/documents.parquet").select("doc_id", "text")
    rows = [tuple(r) for r in docs.collect()]
    assert run(spark, rows) == expected(rows)
