"""Secret scanning with a trigram index in front of the regular expressions.

Every rule's regular expression is read once for the strings that any match
must contain. Their trigrams form a Boolean query. The index holds, for each
text, which of the asked-for trigrams occur; intersecting its postings leaves
the few texts that the expression has to search. Rules without a mandatory
trigram search every text.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from re import _constants as sre
from re import _parser as sre_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from accesslens.llm.staging import stage


@dataclass(frozen=True)
class SecretRule:
    """``pattern`` finds matches; those whose ``group`` is shorter than ``min_length`` are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: Spans are listed by start and then in this order of kinds. The letters of an
#: assignment count in either case, by Unicode: the Kelvin sign is a capital k.
DEFAULT_RULES = (
    SecretRule(
        "assign",
        r"""((?iu:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?((?iu:[A-Za-z0-9+/_.=-]+))""",
        group=2,
        min_length=12,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]+", min_length=18),
    SecretRule("hex", r"[0-9a-f]{16,}"),
    SecretRule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    SecretRule("repo_token", r"gh[opsu]_[A-Za-z0-9]{36}"),
)

#: Letters outside ASCII that differ from an ASCII letter in case only, and these letters.
_CASE_PARTNERS = ("\u017f\u212a\u0130\u0131", "skii")
_MOST_ALTERNATIVES = 64
_MASK_BITS = 63
_GROUP = 256


def _exact(items) -> set[str] | None:
    """All strings a parsed expression can match, or None if they are many or unbounded."""
    strings = {""}
    for op, arg in items:
        if op is sre.LITERAL:
            options = {chr(arg)}
        elif op is sre.SUBPATTERN:
            options = _exact(arg[3])
        elif op is sre.BRANCH:
            branches = [_exact(branch) for branch in arg[1]]
            options = None if None in branches else set().union(*branches)
        elif op is sre.IN and all(kind is sre.LITERAL for kind, _ in arg):
            options = {chr(code) for _, code in arg}
        elif op is sre.MAX_REPEAT and arg[1] == 1:
            inner = _exact(arg[2])
            options = inner if inner is None or arg[0] else inner | {""}
        else:
            options = None
        if options is None or len(strings) * len(options) > _MOST_ALTERNATIVES:
            return None
        strings = {s + o for s in strings for o in options}
    return strings


def trigram_query(pattern: str) -> list[list[frozenset[str]]]:
    """The trigrams every match of ``pattern`` contains, in lower case.

    The outer list is an AND over mandatory parts, each an OR over
    alternatives, each an AND of trigrams. An empty list means that no
    trigram is mandatory.
    """
    parts: list[list[frozenset[str]]] = []
    pending: list = []

    def close() -> None:
        strings = _exact(pending) or {""}
        if min(map(len, strings)) >= 3:
            options = {frozenset(s.lower()[i : i + 3] for i in range(len(s) - 2)) for s in strings}
            parts.append(sorted((o for o in options if not any(other < o for other in options)), key=sorted))
        pending.clear()

    for item in sre_parser.parse(pattern):
        if _exact([*pending, item]) is None:
            close()
        if _exact([item]) is not None:
            pending.append(item)
    close()
    return parts


def _candidate(masks: Column, query: list[list[frozenset[str]]], place: dict[str, int]) -> Column:
    def holds(trigrams: frozenset[str]) -> Column:
        wanted: dict[int, int] = {}
        for trigram in trigrams:
            word, bit = divmod(place[trigram], _MASK_BITS)
            wanted[word] = wanted.get(word, 0) | 1 << bit
        found = (masks[word].bitwiseAND(F.lit(mask).cast("long")) == F.lit(mask).cast("long") for word, mask in wanted.items())
        return reduce(Column.__and__, found)

    return reduce(Column.__and__, (reduce(Column.__or__, map(holds, part)) for part in query))


def _index_candidates(texts: DataFrame, rules: tuple[SecretRule, ...]) -> DataFrame:
    """``key, rules``: the rules whose trigram query a text's postings satisfy, stored.

    ``texts`` has ``key`` and ``text``; equal texts share a key, so copies
    add one posting for each task that reads them.
    """
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    trigrams = sorted({t for query in queries.values() for part in query for option in part for t in option})
    place = {t: i for i, t in enumerate(trigrams)}
    lowered = texts.select("key", F.lower(F.translate("text", *_CASE_PARTNERS)).alias("low"))
    found = F.array_compact(F.array(*(F.when(F.contains("low", F.lit(t)), F.lit(i)) for t, i in place.items())))
    postings = lowered.select("key", F.explode(found).alias("trigram"))
    # One bit for each trigram, in as many numbers as the rules need.
    bit = F.expr(f"shiftleft(1L, trigram % {_MASK_BITS})")
    words = range(len(trigrams) // _MASK_BITS + 1)
    masks = [F.coalesce(F.bit_or(F.when(F.floor(F.col("trigram") / _MASK_BITS) == word, bit)), F.lit(0).cast("long")) for word in words]
    bits = postings.groupBy("key").agg(F.array(*masks).alias("masks"))
    kinds = F.array_compact(F.array(*(F.when(_candidate(F.col("masks"), q, place), F.lit(kind)) for kind, q in queries.items() if q)))
    return stage(bits.select("key", kinds.alias("rules")).where(F.size("rules") > 0), "secret-candidates")


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often ``body`` uses it."""
    return F.transform(F.array(value), body)[0]


def _in_groups(values: Column) -> Column:
    """An array cut into arrays of ``_GROUP`` values; it must not be empty."""

    def cut(values: Column) -> Column:
        groups = F.sequence(F.lit(0), F.floor((F.size(values) - 1) / _GROUP).cast("int"))
        return F.transform(groups, lambda i: F.slice(values, i * _GROUP + 1, F.lit(_GROUP)))

    return _let(values, cut)


def _running(values: Column, merge: Callable[[Column, Column], Column]) -> Column:
    """Running sums or maxima of a non-empty array of whole numbers from 0.

    Growing an array copies it, so it is done within groups and then across
    them: the work stays in proportion to the array for all practical lengths.
    """
    start = F.array(F.lit(0))

    def append(done: Column, value: Column) -> Column:
        return F.concat(done, F.array(merge(F.element_at(done, -1), value)))

    def across(within: Column) -> Column:
        before = F.slice(F.aggregate(within, start, lambda done, group: append(done, F.element_at(group, -1))), 1, F.size(within))
        return F.flatten(F.zip_with(within, before, lambda group, base: F.transform(group, lambda value: merge(base, value))))

    return _let(F.transform(_in_groups(values), lambda group: F.slice(F.aggregate(group, start, append), 2, F.size(group))), across)


def _spans(text: Column, matches: Column, rank: int, rule: SecretRule) -> Column:
    """Places of the valid matches, from the lengths of the gaps between them."""
    gaps = F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches))
    ends = _running(F.zip_with(gaps, matches, lambda gap, match: F.length(gap) + F.length(match)), Column.__add__)
    valid = F.transform(matches, lambda match: F.length(F.regexp_extract(match, rule.pattern, rule.group)) >= rule.min_length)
    placed = F.zip_with(ends, matches, lambda end, match: F.struct((end - F.length(match)).alias("start"), F.lit(rank).alias("rank"), end.alias("end")))
    kept = F.filter(F.zip_with(placed, valid, lambda span, sound: F.when(sound, span)), lambda span: span.isNotNull())
    none = F.array().cast("array<struct<start:int,rank:int,end:int>>")
    return F.when(F.size(matches) > 0, kept).otherwise(none)


def find_secrets(
    docs: DataFrame, rules: tuple[SecretRule, ...] = DEFAULT_RULES, text_col: str = "text", output: str = "secrets"
) -> DataFrame:
    """Add ``output``: an array of ``start, rank, end``, sorted, for every row.

    ``rank`` is the rule's place in ``rules``; places count code points and
    ``end`` is exclusive. Matches of one rule do not overlap. NULL and empty
    texts have no secrets; repeated rows are each reported; an existing
    column named ``output`` is replaced.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    keyed = docs.select(F.struct(*docs.columns).alias("doc"), text.alias("text"), F.xxhash64(text).alias("key"))
    candidates = _index_candidates(docs.select(F.xxhash64(text).alias("key"), text.alias("text")), rules)
    gated = keyed.join(candidates, "key", "left")
    matches = {}
    for i, rule in enumerate(rules):
        all_matches = F.regexp_extract_all("text", F.lit(rule.pattern), F.lit(0))
        if trigram_query(rule.pattern):
            all_matches = F.when(F.array_contains("rules", rule.kind), all_matches).otherwise(F.array().cast("array<string>"))
        matches[f"m{i}"] = all_matches
    matched = gated.select("doc", "text", *(m.alias(name) for name, m in matches.items()))
    spans = F.array_sort(F.concat(*(_spans(F.col("text"), F.col(f"m{i}"), i, rule) for i, rule in enumerate(rules))))
    others = [F.col("doc")[c].alias(c) for c in docs.columns if c != output]
    return matched.select(*others, spans.alias(output))


def listed(spans: Column, rules: tuple[SecretRule, ...] = DEFAULT_RULES) -> Column:
    """Spans as text: ``kind:start:end``, comma-joined."""
    kinds = F.array(*(F.lit(rule.kind) for rule in rules))
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", kinds[s["rank"]], s["start"], s["end"])), ",")


def redacted(text: Column, spans: Column, mark: str = "[redacted]") -> Column:
    """``text`` with every span, overlapping ones together, replaced by ``mark``."""
    ends = F.transform(spans, lambda span: span["end"])
    before = F.slice(F.concat(F.array(F.lit(0)), _running(ends, F.greatest)), 1, F.size(spans))
    steps = F.zip_with(spans, before, lambda span, at: F.struct(span["start"].alias("start"), at.alias("at"), F.greatest(at, span["end"]).alias("end")))
    # Finding a place in a text takes longer the further on it is, so each group of spans gets its own section.
    sections = F.transform(_in_groups(steps), lambda group: F.struct(
        group.alias("steps"), group[0]["at"].alias("base"), F.substring(text, group[0]["at"] + 1, F.element_at(group, -1)["end"] - group[0]["at"]).alias("text")
    ))

    def rewrite(section: Column) -> Column:
        kept = lambda step: F.concat(F.substring(section["text"], step["at"] - section["base"] + 1, step["start"] - step["at"]), F.lit(mark))
        return F.array_join(F.transform(section["steps"], lambda step: F.when(step["start"] >= step["at"], kept(step)).otherwise("")), "")

    rest = F.substring(text, F.array_max(ends) + 1, F.length(text))
    return F.when(F.size(spans) > 0, F.concat(F.array_join(F.transform(sections, rewrite), ""), rest)).otherwise(text)
