"""Find secrets through an index of the three-character strings that they must hold.

Every rule is a regular expression.  From its parse tree follows a Boolean
query over trigrams: what each match must contain, in lower case.  The index
lists, for each trigram of these queries, the documents that hold it.  A
rule's expression runs only on documents that its query leaves; a rule with
no mandatory trigram runs on all.
"""

from __future__ import annotations

import re._constants as kinds
import re._parser as regex_parser
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from starloom.operators.keys import materialize


@dataclass(frozen=True)
class Rule:
    """A kind of secret: its expression, and the least length of one of its groups."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # A shorter run of these characters can hold no match, so 32 may be asked for at once.
    Rule("hex", r"[0-9a-f]{32,}", 0, 32),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0, 1),
    Rule("hosted_git", r"gh[pousr]_[A-Za-z0-9]{36,}", 0, 40),
    Rule("chat_bot", r"xox[abprs]-[A-Za-z0-9-]{10,}", 0, 15),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]+", 0, 1),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}", 0, 39),
)

# A query is a set of alternatives, each a set of trigrams; an empty one asks for nothing.
Query = frozenset[frozenset[str]]
_SPANS = "array<struct<start:int,rule:int,end:int,kind:string>>"
# Longer lists of exact strings are cut to their trigrams.
_MAX_EXACT = 16


def _trigrams(texts: set[str]) -> Query:
    return _simplest({frozenset(t[i : i + 3] for i in range(len(t) - 2)) for t in texts})


def _simplest(alternatives: set[frozenset[str]]) -> Query:
    """Without alternatives that ask for more than another one does."""
    return frozenset(a for a in alternatives if not any(b < a for b in alternatives))


def _both(a: Query, b: Query) -> Query:
    return _simplest({x | y for x in a for y in b})


_ANYTHING: Query = frozenset({frozenset()})


def trigram_query(pattern: str) -> Query:
    """What every match of ``pattern`` contains in lower case, as alternative sets of trigrams."""
    texts, needed = _walk(regex_parser.parse(pattern))
    return needed if texts is None else _both(needed, _trigrams(texts))


def _walk(nodes) -> tuple[set[str] | None, Query]:
    """All strings that the nodes can match, if they are few, and the trigrams needed besides."""
    texts, complete, needed = {""}, True, _ANYTHING
    for kind, value in nodes:
        own, own_needed = _node(kind, value)
        needed = _both(needed, own_needed)
        if own is not None and len(texts) * len(own) <= _MAX_EXACT:
            texts = {a + b for a in texts for b in own}
        else:
            # The known stretch ends here and another one starts.
            needed = _both(needed, _trigrams(texts))
            texts, complete = own or {""}, False
    return (texts, needed) if complete else (None, _both(needed, _trigrams(texts)))


def _node(kind, value) -> tuple[set[str] | None, Query]:
    if kind is kinds.LITERAL:
        return {chr(value).lower()}, _ANYTHING
    if kind is kinds.IN and all(k is kinds.LITERAL for k, _ in value):
        return {chr(v).lower() for _, v in value}, _ANYTHING
    if kind is kinds.SUBPATTERN:
        return _walk(value[3])
    if kind is kinds.BRANCH:
        branches = [_walk(branch) for branch in value[1]]
        if all(texts is not None and need == _ANYTHING for texts, need in branches):
            return set().union(*[texts for texts, _ in branches]), _ANYTHING
        return None, _simplest(set().union(*[_both(need, _trigrams(texts or {""})) for texts, need in branches]))
    if kind in (kinds.MAX_REPEAT, kinds.MIN_REPEAT):
        least, most, body = value
        texts, need = _walk(body)
        if (least, most) == (0, 1) and texts is not None and need == _ANYTHING:
            return texts | {""}, _ANYTHING
        return None, _both(need, _trigrams(texts or {""})) if least else _ANYTHING
    return None, _ANYTHING


def trigram_postings(df: DataFrame, keys: list[str], text: str, trigrams: list[str]) -> DataFrame:
    """The index: a row for each of ``trigrams`` in each text, in lower case."""
    said = df.select(*keys, F.lower(text).alias("_said"))
    held = F.array(*[F.when(F.contains("_said", F.lit(t)), F.lit(t)) for t in trigrams])
    return said.select(*keys, F.explode(F.array_compact(held)).alias("trigram"))


def _spans(text: Column, rule: Rule, order: int) -> Column:
    """Start and end (exclusive) of every match long enough, in code points."""
    found = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0))
    measured = F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(rule.group))
    between = F.split(text, rule.pattern, -1)
    def step(state: Column, part: Column) -> Column:
        start = state["at"] + F.length(part["between"])
        end = start + F.coalesce(F.length(part["found"]), F.lit(0))
        one = F.array(F.struct(start.alias("start"), F.lit(order).alias("rule"), end.alias("end"), F.lit(rule.kind).alias("kind")))
        kept = F.when(F.length(part["measured"]) >= rule.least, F.concat(state["spans"], one)).otherwise(state["spans"])
        return F.struct(end.alias("at"), kept.cast(_SPANS).alias("spans"))

    parts = F.arrays_zip(between.alias("between"), found.alias("found"), measured.alias("measured"))
    none = F.struct(F.lit(0).alias("at"), F.array().cast(_SPANS).alias("spans"))
    return F.when(F.regexp_like(text, F.lit(rule.pattern)), F.aggregate(parts, none, step, lambda s: s["spans"])).otherwise(
        F.array().cast(_SPANS)
    )


def find_secrets(df: DataFrame, key: str = "doc_id", text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """One row per document: ``key`` and ``secrets``, its spans ordered by start, then by rule.

    Matches of one rule are leftmost and do not overlap.  Positions count
    code points, ends are exclusive.  NULL and empty texts hold none;
    repeated rows and keys each get their own result.  Only ``key`` and
    ``text`` are read, so other columns of any name do no harm.
    """
    queries = [trigram_query(rule.pattern) for rule in rules]
    indexed = [i for i, query in enumerate(queries) if query != _ANYTHING]
    scanned = [i for i, query in enumerate(queries) if query == _ANYTHING]
    docs = df.select(F.struct(F.col(key)).alias("_key"), F.xxhash64(text).alias("_hash"), F.coalesce(text, F.lit("")).alias("_text"))
    keys = ["_key", "_hash"]
    everywhere = F.concat(*[_spans(F.col("_text"), rules[i], i) for i in scanned]) if scanned else F.array()
    result = docs.select(*keys, everywhere.cast(_SPANS).alias("_scanned"))
    if not indexed:
        return result.select(F.col("_key")[key].alias(key), F.sort_array("_scanned").alias("secrets"))

    wanted = sorted({t for i in indexed for alternative in queries[i] for t in alternative})
    postings = trigram_postings(docs, keys, "_text", wanted)

    def holds(query: Query) -> Column:
        """Whether the document is in the postings of every trigram of an alternative.

        Repeated rows may let a document pass without need, never hold one back.
        """
        return reduce(lambda a, b: a | b, [F.count_if(F.col("trigram").isin(*each)) >= len(each) for each in query])

    # Written first, so that Spark knows its size when it plans the join with the texts.
    candidates = materialize(
        postings.groupBy(*keys)
        .agg(F.array_compact(F.array(*[F.when(holds(queries[i]), F.lit(i)) for i in indexed])).alias("_rules"))
        .where(F.size("_rules") > 0),
        "secret-candidates",
    )
    searched = (
        candidates.join(docs, keys)
        .select(
            *keys,
            F.concat(*[
                F.when(F.array_contains("_rules", i), _spans(F.col("_text"), rules[i], i)).otherwise(F.array().cast(_SPANS))
                for i in indexed
            ]).alias("_found"),
        )
        .dropDuplicates(keys)
    )
    both = F.concat("_scanned", F.coalesce("_found", F.array().cast(_SPANS)))
    return result.join(searched, keys, "left").select(F.col("_key")[key].alias(key), F.sort_array(both).alias("secrets"))
