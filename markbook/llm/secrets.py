"""Secret scanning with a trigram index.

Each rule's regular expression gives a Boolean query over the three-letter sequences that any match
must contain.  Posting lists for exactly those sequences are built over all documents and combined
to candidates; only candidates are searched for the rule.  A rule without mandatory trigrams is
searched in every document.
"""

from __future__ import annotations

from functools import reduce
from itertools import product
from operator import or_
from re import _constants as op
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from markbook.llm.common import stored, texts

#: kind: (pattern, group that must have the least length, least length).  Kinds are listed in the
#: order in which spans with equal starts are reported.
RULES = {
    "assign": (r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    "access": (r"AKIA[A-Z0-9]+", 0, 18),
    "hex": (r"[0-9a-f]{16,}", 0, 16),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 0),
    "github": (r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    "google": (r"AIza[A-Za-z0-9_-]{35}", 0, 39),
    "web_token": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 0),
}
SPANS = "array<struct<start:int,kind_order:int,end:int,kind:string>>"
MOST_WORDINGS = 64  # literal wordings of one rule that are told apart


def trigram_query(pattern: str) -> list[list[str]]:
    """Alternatives of trigrams (lower case) of which every match contains one whole alternative.

    Reads the standard library's parse of the pattern.  Literal runs are multiplied out over
    branches and small character sets; anything else ends a run, as does a part that would make more
    than MOST_WORDINGS.  An empty list means that no trigram is mandatory.
    """
    def wordings(items) -> list[str]:
        """Literal skeletons: runs of known characters, with a NUL for every unknown stretch."""
        out = [""]
        for kind, value in items:
            if kind is op.LITERAL:
                more = [chr(value)]
            elif kind is op.SUBPATTERN:
                more = wordings(value[3])
            elif kind is op.BRANCH:
                more = [w for branch in value[1] for w in wordings(branch)]
            elif kind is op.IN and all(k is op.LITERAL for k, _ in value) and len(value) <= 6:
                more = [chr(v) for _, v in value]
            elif kind is op.MAX_REPEAT and value[0] == 0 and value[1] == 1:
                more = ["", *wordings(value[2])]
            elif kind is op.MAX_REPEAT and value[0] > 0:
                more = [w + "\0" for w in wordings(value[2])]
            else:
                more = ["\0"]
            longer = {a + b for a, b in product(out, more)}
            out = sorted(longer if len(longer) <= MOST_WORDINGS else {a + "\0" for a in out})
        return out

    found = set()
    for wording in wordings(_parser.parse(pattern)):
        grams = {run[i:i + 3] for run in wording.lower().split("\0") for i in range(len(run) - 2)}
        if not grams:
            return []
        found.add(tuple(sorted(grams)))
    return [list(x) for x in sorted(found) if not any(set(y) < set(x) for y in found)]


def posting_lists(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """(trigram, doc_id) for every document that has one of ``trigrams``, whatever the case."""
    low = F.lower("text")
    present = F.array_compact(F.array(*(F.when(F.contains(low, F.lit(t)), F.lit(t)) for t in trigrams)))
    return texts(docs).select("doc_id", F.explode(present).alias("trigram"))


def _candidates(postings: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """(doc_id, rules): the rules whose queries the document's posting lists fulfil."""
    has = lambda grams: F.forall(F.array(*map(F.lit, grams)), lambda g: F.array_contains("trigrams", g))
    rules = F.array_compact(F.array(*(
        F.when(reduce(or_, map(has, alternatives)), F.lit(rule))
        for rule, alternatives in queries.items())))
    return (postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
            .select("doc_id", rules.alias("rules")).where(F.size("rules") > 0))


def _spans(kind: str, order: int) -> Column:
    """Array of (start, order, end, kind) of a rule's leftmost non-overlapping matches.

    The pieces between the matches give their positions: a match begins where all earlier pieces
    and matches end.  Positions count code points.
    """
    pattern, group, least = RULES[kind]
    whole = F.regexp_extract_all("text", F.lit(pattern), F.lit(0))
    part = F.regexp_extract_all("text", F.lit(pattern), F.lit(group)) if group else whole
    lengths = F.zip_with(F.slice(F.split("text", pattern, -1), 1, F.size(whole)), F.arrays_zip(
        whole.alias("whole"), part.alias("part")), lambda before, m: F.struct(
            F.char_length(before).alias("before"), F.char_length(m["whole"]).alias("n"),
            F.char_length(m["part"]).alias("part")))
    start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))

    def add(state, m):
        at = state["at"] + m["before"]
        span = F.struct(at.alias("start"), F.lit(order).alias("kind_order"), (at + m["n"]).alias("end"), F.lit(kind).alias("kind"))
        return F.struct((at + m["n"]).alias("at"), F.when(m["part"] >= least, F.array_append(state["spans"], span))
                        .otherwise(state["spans"]).alias("spans"))
    return F.aggregate(lengths, start, add, lambda state: state["spans"])


def _with_spans(docs: DataFrame) -> DataFrame:
    """``docs`` under the alias d, with all spans of each row as the column secret_spans."""
    queries = {kind: trigram_query(rule[0]) for kind, rule in RULES.items()}
    indexed = {kind: q for kind, q in queries.items() if q}
    trigrams = sorted({t for q in indexed.values() for alternative in q for t in alternative})
    found = stored(_candidates(posting_lists(docs, trigrams), indexed), "secret-candidates")
    none = F.array().cast(SPANS)
    rows = docs.alias("d").join(found.alias("f"), F.col("d.doc_id").eqNullSafe(F.col("f.doc_id")), "left")
    spans = [(_spans(kind, i) if kind not in indexed else
              F.when(F.array_contains("f.rules", kind), _spans(kind, i)).otherwise(none))
             for i, kind in enumerate(RULES)]
    return rows.select("d.*", F.array_sort(F.flatten(F.array(*(F.coalesce(s, none) for s in spans)))).alias("secret_spans"))


def scan_secrets(docs: DataFrame) -> DataFrame:
    """doc_id and spans, an array of (start, kind_order, end, kind) in order, for every document.

    Null and empty texts have no spans; repeated rows and rows without an id are scanned like any
    other; an empty table gives an empty result.
    """
    return _with_spans(texts(docs)).select("doc_id", F.col("secret_spans").alias("spans"))


def redact_secrets(docs: DataFrame, mark: str = "[SECRET]") -> DataFrame:
    """The documents with ``mark`` in place of every secret; overlapping secrets get one mark.

    All columns stay; n_chars, where there is one, follows the new text.
    """
    def add(state, s):
        before = F.substring("text", state["at"] + 1, F.greatest(s["start"] - state["at"], F.lit(0)))
        return F.struct(F.greatest(state["at"], s["end"]).alias("at"), F.when(
            s["start"] < state["at"], state["text"]).otherwise(F.concat(state["text"], before, F.lit(mark))).alias("text"))

    found = _with_spans(docs)
    clean = F.aggregate("secret_spans", F.struct(F.lit(0).alias("at"), F.lit("").alias("text")), add,
                        lambda state: F.concat(state["text"], F.substring("text", state["at"] + 1, F.char_length("text"))))
    out = found.withColumn("text", F.when(F.size("secret_spans") > 0, clean).otherwise(F.col("text")))
    if "n_chars" in docs.columns:
        out = out.withColumn("n_chars", F.when(F.size("secret_spans") > 0, F.char_length("text")).otherwise(F.col("n_chars")).cast(docs.schema["n_chars"].dataType))
    return out.select(*docs.columns)


def listed(spans: Column) -> Column:
    """The spans as text: kind:start:end, comma-joined."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")
