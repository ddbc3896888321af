"""URL and query-string expressions.

Two query-string dialects exist. A tracker payload drops pairs without a value
(`k`, `k=`) and form-decodes values; a page URL keeps such keys as present but blank
and never decodes. Both split on '&' and then on '=' with trailing empty pieces
discarded, ignore pieces of three or more parts, and let the last duplicate key win.

A query string is split by one pattern for keys and values, and its values are decoded by
Spark's higher-order functions, never in Python.
"""

from __future__ import annotations

import re
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from footfall.functions.text import is_blank

URL_FIELDS = ["scheme", "domain", "path", "query", "fragment", "params",
              "url_without_query", "path_query_fragment"]


def _decode_pass(v: Column) -> Column:
    """One form-decoding pass; a value cut inside its last escape ('ab%2') loses those two characters."""
    cut = F.substring(v, F.lit(1), F.length(v) - 2)
    cut_escape = (F.length(v) >= 2) & (F.substring(v, -2, 1) == "%")
    return F.coalesce(F.try_url_decode(v), F.when(cut_escape, F.try_url_decode(cut)))


def _second_pass(once: Column) -> Column:
    """Decode again when the first result holds a '%' past its first character."""
    return F.when(once.contains("%") & (F.instr(once, "%") > 1), _decode_pass(once)).otherwise(once)  # instr() alone is slow


def form_decode(v: Column) -> Column:
    """Form-decode a value, and once more when the result holds a '%' past its first character.

    'x%2520y' -> 'x y'; '%2520y' -> '%20y'; 'ab%2' -> 'ab'; 'ab%' and '100%25' -> null.
    """
    return _second_pass(_decode_pass(v))


LAST_WIN = ("spark.sql.mapKeyDedupPolicy", "LAST_WIN")


def last_key_wins(spark) -> None:
    """Maps built from repeated keys keep the last value, the rule of both query dialects.

    Spark applies this session setting inside `map_from_arrays`, which keeps the
    de-duplication a single hash pass per row.
    """
    spark.conf.set(*LAST_WIN)


#: One piece of a query string behind its '&', as 'key=value': any run of '=' may end it, a third part may not.
VALUED_PIECE = r"&([^&=]*+=[^&=]++)=*+(?![^&])"
#: One piece as key and value, bare keys too ('k', 'k=' and the empty piece, but no piece of marks alone), whose value is empty.
ANY_PIECE = r"&(?!=++(?![^&]))([^&=]*+)=?+([^&=]*+)=*+(?![^&])"


def _valued_pairs(query: Column, keys: Iterable[str] | None = None) -> Column:
    """Map of a query string's keys to values, not decoded; only pieces with a value and one of `keys`, if given.

    One search finds the pieces; joined again, they split plainly. Without any, the map holds an empty key and a null.
    """
    piece = VALUED_PIECE if keys is None else VALUED_PIECE.replace("[^&=]*+", f"(?:{'|'.join(map(re.escape, keys))})")
    found = F.regexp_extract_all(F.concat(F.lit("&"), query), F.lit(piece), F.lit(1))
    return F.when(query.isNotNull(), F.str_to_map(F.array_join(found, "&"), F.lit("&"), F.lit("=")))


def add_payload_params(df: DataFrame, payload: Column, out: str, keys: Iterable[str] | None = None) -> DataFrame:
    """Add map column `out` with the decoded, present values of a tracker payload.

    Pairs without a value and pairs of three parts are dropped, the last duplicate key wins
    (see `last_key_wins`), then values that fail to decode or are blank (empty after trimming,
    '-', 'null') are left out. Each map is a column of its own: the raw pairs, the first
    decoding pass, the second pass, then the blank filter, each computed once per row.
    With `keys`, the map holds these at most, and nothing else is decoded.
    """
    last_key_wins(df.sparkSession)
    d = df.withColumn("_pp_raw", _valued_pairs(payload, keys))
    d = d.withColumn("_pp_once", F.transform_values("_pp_raw", lambda k, v: F.when(v.contains("%") | v.contains("+"), _decode_pass(v)).otherwise(v)))
    d = d.withColumn("_pp_dec", F.transform_values("_pp_once", lambda k, v: _second_pass(v)))
    return (d.withColumn(out, F.map_filter("_pp_dec", lambda k, v: ~is_blank(v)))
            .drop("_pp_raw", "_pp_once", "_pp_dec"))


def query_params(query: Column) -> Column:
    """URL query as a map, undecoded; bare keys ('k', 'k=') are kept with empty values."""
    marked = F.concat(F.lit("&"), F.rtrim(query, F.lit("&")))
    return F.map_from_arrays(F.regexp_extract_all(marked, F.lit(ANY_PIECE), F.lit(1)), F.regexp_extract_all(marked, F.lit(ANY_PIECE), F.lit(2)))


def remove_dot_segments(path: Column) -> Column:
    """Drop '.' segments and resolve '..' against the previous segment ('/a/./b/../c' -> '/a/c')."""
    segs = F.split(path, "/", -1)
    body = F.slice(segs, 2, F.greatest(F.size(segs) - 1, F.lit(0)))
    kept = F.aggregate(
        body, F.array().cast("array<string>"),
        lambda acc, s: F.when(s == ".", acc)
        .when(s == "..", F.slice(acc, 1, F.greatest(F.size(acc) - 1, F.lit(0))))
        .otherwise(F.array_append(acc, s)))
    last = F.element_at(segs, -1)
    kept = F.when(last.isin(".", ".."), F.array_append(kept, F.lit(""))).otherwise(kept)
    joined = F.concat(F.get(segs, 0), F.lit("/"), F.array_join(kept, "/"))
    return F.when(path.contains("/.") | path.startswith("."), joined).otherwise(path)


def add_url_parts(df: DataFrame, url: Column | str, out: str, fields: Iterable[str] = URL_FIELDS) -> DataFrame:
    """Add struct column `out` with the parts of `url`, tolerant of illegal URLs: all, or only `fields`.

    scheme is the text before the first '://'; the domain runs to the next '/', '?' or '#'
    and keeps any port. When '#' comes before '?', the fragment lies between them and the
    query follows. The path never holds the fragment.

    Each intermediate piece is its own column, so the expression stays small however
    many later expressions read the parts.
    """
    u = F.col(url) if isinstance(url, str) else url
    last_key_wins(df.sparkSession)
    d = (df.withColumn("_u_url", u)
         .withColumn("_u_has", F.instr("_u_url", "://") > 0)
         .withColumn("_u_after", F.when(F.col("_u_has"),
                                        F.substring("_u_url", F.instr("_u_url", "://") + 3, F.length("_u_url"))))
         .withColumn("_u_domain", F.when(F.col("_u_has"), F.regexp_extract("_u_after", r"^([^/?#]*)", 1)))
         .withColumn("_u_rest", F.when(F.col("_u_has"), F.substring("_u_after", F.length("_u_domain") + 1,
                                                                    F.length("_u_after"))).otherwise(F.col("_u_url")))
         .withColumn("_u_raw_path", F.regexp_extract("_u_rest", r"^([^?#]*)", 1))
         .withColumn("_u_tail", F.substring("_u_rest", F.length("_u_raw_path") + 1, F.length("_u_rest"))))
    tail = F.col("_u_tail")
    frag_first = tail.startswith("#")
    query_first = tail.startswith("?")
    d = (d.withColumn("_u_query", F.when(frag_first & (F.instr(tail, "?") > 0),
                                         F.substring(tail, F.instr(tail, "?") + 1, F.length(tail)))
                      .when(query_first, F.regexp_extract(tail, r"^\?([^#]*)", 1)))
         .withColumn("_u_fragment", F.when(frag_first, F.regexp_extract(tail, r"^#([^?]*)", 1))
                     .when(query_first & (F.instr(tail, "#") > 0),
                           F.substring(tail, F.instr(tail, "#") + 1, F.length(tail))))
         .withColumn("_u_path", remove_dot_segments(F.col("_u_raw_path")))
         .withColumn("_u_scheme", F.when(F.col("_u_has"), F.substring_index("_u_url", "://", 1))))
    path, query, fragment = F.col("_u_path"), F.col("_u_query"), F.col("_u_fragment")
    pqf = F.concat(path, F.coalesce(F.concat(F.lit("?"), query), F.lit("")),
                   F.coalesce(F.concat(F.lit("#"), fragment), F.lit("")))
    parts = {"scheme": F.col("_u_scheme"), "domain": F.col("_u_domain"), "path": path, "query": query,
             "fragment": fragment, "params": query_params(query),
             "url_without_query": F.concat("_u_scheme", F.lit("://"), "_u_domain", path), "path_query_fragment": pqf}
    d = d.withColumn(out, F.when(F.col("_u_url").isNotNull(), F.struct(*[parts[f].alias(f) for f in fields])))
    return d.drop("_u_url", "_u_has", "_u_after", "_u_domain", "_u_rest", "_u_raw_path", "_u_tail",
                  "_u_query", "_u_fragment", "_u_path", "_u_scheme")
