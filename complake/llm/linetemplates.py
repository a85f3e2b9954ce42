"""Lines that recur across documents, also where single fields vary.

A tree of fixed depth sorts lines by their number of words, then by their leading words, with
words that hold a digit taken as variable.  The lines of a leaf are cut into a fixed number
of fields.  A leaf has many templates: each way to leave a few fields of a line open gives one,
which holds all lines with the same other fields, and the most common value of each field
gives one more.  A line that shares no template is one of its own.
Only counts of values are shuffled, so a line or a leaf may hold any share of the rows.
"""

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pandas as pd
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from complake.llm.storage import Workspace

#: Leading words that lead to a leaf.
DEPTH = 3
FIELDS = 8
#: Of so many fields with words, one may differ from the template.
AGREEING = 4
#: A template in at least this many documents is dropped.
MIN_DOCS = 3
VARIABLE = "<*>"
DIGIT = re.compile(r"\d")


def lines_of(text: Column) -> Column:
    return F.split(text, "\n")


def open_fields(size: int) -> tuple[int, int]:
    """For a line of ``size`` words: which fields may differ from a template, as bits, and how many of them.

    Fields that are empty or hold only leading words are the same in the whole leaf.  One of the
    others has to agree, or all lines of a short leaf would be one template.
    """
    cuts = [size * i // FIELDS for i in range(FIELDS + 1)]
    free = [i for i in range(FIELDS) if cuts[i + 1] > max(DEPTH, cuts[i])]
    return sum(1 << i for i in free), max(0, min(min(size, FIELDS) // AGREEING, len(free) - 1))


def line_keys(line: str) -> list[int] | None:
    """Hashes of a line's leaf, of the line itself and of its fields, and its open fields; None for a blank line."""
    words = line.split()
    if not words:
        return None
    if DIGIT.search(line):
        words = [VARIABLE if DIGIT.search(w) else w for w in words]
    size, digest = len(words), xxhash.xxh64_intdigest
    # Field i holds the words from i/8 to (i+1)/8 of the line; in a short line some are empty.
    cuts = [size * i // FIELDS for i in range(FIELDS + 1)]
    fields = [digest(" ".join(words[a:b])) for a, b in zip(cuts, cuts[1:])]
    return [digest(" ".join([str(size), *words[:DEPTH]])), digest(" ".join(words)), *fields, *open_fields(size)]


def parse_lines(docs: DataFrame) -> DataFrame:
    """``doc_id, place, leaf, line``, the fields ``f0`` to ``f7`` and the open ones of every line with a word."""
    def parse(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = [(i, place, keys) for i, text in enumerate(batch["text"]) if text
                    for place, line in enumerate(text.split("\n")) if (keys := line_keys(line))]
            keys = np.array([k for _, _, k in rows], dtype=np.uint64).view(np.int64).reshape(-1, FIELDS + 4)
            out = pd.DataFrame({"doc_id": batch["doc_id"].to_numpy()[[i for i, _, _ in rows]], "place": [p for _, p, _ in rows]})
            out["leaf"], out["line"] = keys[:, 0], keys[:, 1]
            for i in range(FIELDS):
                out[f"f{i}"] = keys[:, i + 2].astype(np.int32)
            out["free"], out["open"] = keys[:, -2].astype(np.int32), keys[:, -1].astype(np.int32)
            yield out

    columns = ", ".join(f"f{i} int" for i in range(FIELDS))
    return docs.select("doc_id", "text").mapInPandas(parse, f"doc_id long, place int, leaf long, line long, {columns}, free int, open int")


def open_templates() -> Column:
    """Hashes of all templates of a line that leave as many of its fields open as may differ."""
    found = []
    for n in range(1, FIELDS // AGREEING + 1):
        for some in combinations(range(FIELDS), n):
            bits = sum(1 << i for i in some)
            rest = [f"f{i}" for i in range(FIELDS) if i not in some]
            found.append(F.when((F.col("open") == n) & (F.col("free").bitwiseAND(bits) == bits),
                                F.xxhash64("leaf", F.lit(bits), *rest)))
    return F.array_compact(F.array(*found))


def recurring_lines(docs: DataFrame, work: Workspace, min_docs: int = MIN_DOCS) -> DataFrame:
    """``doc_id, place`` of every line whose template is in at least ``min_docs`` documents."""
    names = [f"f{i}" for i in range(FIELDS)]
    parsed = work.save(parse_lines(docs), "parsed")
    single = parsed.where("open > 0").groupBy("leaf", "line").agg(
        F.count(F.lit(1)).alias("n"), *(F.min(f).alias(f) for f in [*names, "free", "open"]))
    # A leaf with one line needs no template: the line is its own.
    # Tables by leaf are small and stored, so that Spark broadcasts them or splits a hot leaf between tasks.
    mixed = work.save(single.groupBy("leaf").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("all")).where(
        (F.col("kinds") > 1) & (F.col("all") >= min_docs)).select("leaf"), "mixed")
    varied = work.save(single.join(mixed, "leaf"), "varied")
    values = varied.select("leaf", "n", F.posexplode(F.array(*names)).alias("field", "value"))
    common = values.groupBy("leaf", "field", "value").agg(F.sum("n").alias("n")).groupBy("leaf", "field").agg(
        F.max(F.struct("n", "value")).alias("top"))
    template = work.save(common.groupBy("leaf").agg(*(
        F.max(F.when(F.col("field") == i, F.col("top.value"))).alias(f"t{i}") for i in range(FIELDS))), "common")
    differing = sum(((F.col(f"f{i}") != F.col(f"t{i}")).cast("int") for i in range(FIELDS)), F.lit(0))
    typical = work.save(varied.join(template, "leaf").where(differing <= F.col("open")).select(
        "leaf", "line", F.col("leaf").alias("template")), "typical")
    opened = varied.select("leaf", "line", "n", F.explode(open_templates()).alias("template"))
    # A template with one line says no more than the line.
    shared = work.save(opened.groupBy("template").agg(F.count(F.lit(1)).alias("kinds"), F.sum("n").alias("all")).where(
        (F.col("kinds") > 1) & (F.col("all") >= min_docs)).select("template"), "shared")
    members = typical.union(opened.join(shared, "template").select("leaf", "line", "template"))
    # Stored, as is the list below, so that Spark knows their size: they are broadcast if small, and else a hot key is split between tasks.
    templates = work.save(members.groupBy("leaf", "line").agg(F.collect_set("template").alias("templates")), "templates")
    placed = work.save(parsed.select("doc_id", "place", "leaf", "line").join(templates, ["leaf", "line"], "left").select(
        "doc_id", "place", F.explode(F.coalesce("templates", F.array("line"))).alias("template")), "placed")
    often = placed.select("template", "doc_id").distinct().groupBy("template").count().where(F.col("count") >= min_docs)
    often = work.save(often.select("template"), "often")
    return placed.join(often, "template", "left_semi").select("doc_id", "place").distinct()


def drop_recurring_lines(docs: DataFrame, min_docs: int = MIN_DOCS) -> DataFrame:
    """Take lines out of ``docs(doc_id, text)`` whose template recurs across documents.

    Returns ``doc_id``, the remaining ``text`` and ``dropped_lines`` for every row.  Blank lines stay;
    a null text stays null.  Rows that repeat a ``doc_id`` count as one document and lose the same
    lines.  A row without ``doc_id`` counts for no template and stays whole.
    """
    docs = docs.select("doc_id", "text")
    found = recurring_lines(docs, Workspace(docs.sparkSession, "line-templates"), min_docs)
    drop = found.where("doc_id is not null").groupBy("doc_id").agg(F.collect_set("place").alias("drop"))
    joined = docs.join(drop, "doc_id", "left")
    kept = F.filter(lines_of(F.col("text")), lambda line, i: ~F.array_contains("drop", i))
    text = F.when(F.col("drop").isNull(), F.col("text")).otherwise(F.array_join(kept, "\n"))
    return joined.select("doc_id", text.alias("text"), F.coalesce(F.size("drop"), F.lit(0)).alias("dropped_lines"))
