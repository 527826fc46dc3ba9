"""Finding and redacting credentials, in built-in expressions only.

Each rule's pattern gives a Boolean query over trigrams. The query is answered from a trigram index, and only its
candidates are verified with the pattern. A rule without mandatory trigrams is verified on every document.
"""

from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillworth.llm.frames import pack, store, unpack, unpack_edited
from tillworth.llm.spans import bind_once, merge_spans, replace_spans, span
from tillworth.llm.trigrams import (
    MATCH_ALL,
    TrigramQuery,
    build_index,
    find_candidate_postings,
    posting_id,
    build_trigram_query,
)

REDACTED = "[REDACTED]"


@dataclass(frozen=True)
class SecretRule:
    """A kind of secret.

    The secret is the ``group`` with which a match of the pattern ends, and counts from ``min_chars`` on. Matches
    are leftmost and do not overlap, and one that is too short still uses up its text. A match is never empty.
    """

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


# Secrets of no particular service.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([A-Za-z0-9+/_.=-]+)""",
        2,
        8,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{12,}"),
    SecretRule("hex", r"[0-9a-f]{32,}"),
)
# Published formats of tokens and keys.
FORMAT_RULES = (
    SecretRule("github", r"\bgh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack", r"\bxox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("stripe", r"\b[rs]k_live_[A-Za-z0-9]{16,}"),
    SecretRule("jwt", r"(?<![\w-])eyJ[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@\[]++)(?=@)", 1, 6),
    SecretRule(
        "private_key",
        r"-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----\s*+([A-Za-z0-9+/=\r\n]+)",
        1,
        16,
    ),
)
DEFAULT_RULES = BASE_RULES + FORMAT_RULES


def with_secrets(
    docs: DataFrame,
    rules: Sequence[SecretRule] = DEFAULT_RULES,
    index: DataFrame | None = None,
) -> DataFrame:
    """Add ``secrets``: the ``start``, ``end`` and ``kind`` of each match in the whole ``text``, by start and rule.

    The secret itself runs from ``secret_start`` to the end. Offsets count code points from 0, and matches of
    different kinds may overlap. ``index`` is a stored ``build_index`` of these documents; by default one is built
    for the rules. Null and empty texts have no secrets. A ``doc_id`` may be null or repeated. A column named
    ``secrets`` is replaced, and all others pass through. An empty table stays empty.
    """
    return unpack(_scan(docs, rules, index, F.length), secrets=F.col("secrets"))


def redact_secrets(
    docs: DataFrame, rules: Sequence[SecretRule] = DEFAULT_RULES
) -> DataFrame:
    """Put ``REDACTED`` in place of every secret. Every row stays, and a text without a secret is unchanged."""
    values = F.transform(
        "secrets", lambda match: span(match["secret_start"], match["end"])
    )
    scanned = _scan(docs, rules, None, F.octet_length).withColumn(
        "spans", merge_spans(values)
    )
    return unpack_edited(
        scanned, replace_spans(F.col("row.text"), F.col("spans"), REDACTED)
    )


def _scan(
    docs: DataFrame,
    rules: Sequence[SecretRule],
    index: DataFrame | None,
    length: Callable[[Column], Column],
) -> DataFrame:
    queries = {
        rule.pattern: query
        for rule in rules
        if (query := build_trigram_query(rule.pattern)) != MATCH_ALL
    }
    rows = pack(docs, posting=posting_id())
    if queries:
        index = (
            build_index(
                docs, set().union(*map(TrigramQuery.trigrams, queries.values()))
            )
            if index is None
            else index
        )
        rows = rows.join(
            store(find_candidate_postings(index, queries)), "posting", "left"
        )

    def verified(place: int, rule: SecretRule) -> Column:
        text = F.col("row.text")
        is_candidate = (
            F.array_contains("names", rule.pattern)
            if rule.pattern in queries
            else F.lit(True)
        )
        secrets = F.when(
            text.rlike(rule.pattern), _find_rule_matches(text, rule, place, length)
        )
        return F.coalesce(F.when(is_candidate, secrets), F.array())

    found = F.sort_array(
        F.concat(*(verified(place, rule) for place, rule in enumerate(rules)))
    )
    return rows.withColumn(
        "secrets", F.transform(found, lambda secret: secret.dropFields("place"))
    )


def _find_rule_matches(
    text: Column, rule: SecretRule, place: int, length: Callable[[Column], Column]
) -> Column:
    """A rule's secrets. A match ends where the lengths of all matches and of the gaps before them add up to."""
    matches = F.regexp_extract_all(text, F.lit(rule.pattern), 0)
    steps = F.zip_with(
        F.split(text, rule.pattern),
        matches,
        lambda gap, match: length(gap) + length(match),
    )

    def located(found: Column, end: Column) -> Column:
        fields = F.struct(
            (end - length(found["match"])).alias("start"),
            F.lit(place).alias("place"),
            end.alias("end"),
            F.lit(rule.kind).alias("kind"),
            (end - length(found["secret"])).alias("secret_start"),
        )
        return F.when(F.length(found["secret"]) >= rule.min_chars, fields)

    secrets = F.regexp_extract_all(text, F.lit(rule.pattern), rule.group)
    found = F.zip_with(
        matches,
        secrets,
        lambda match, secret: F.struct(match.alias("match"), secret.alias("secret")),
    )
    return F.array_compact(F.zip_with(found, bind_once(steps, _prefix_sums), located))


def _prefix_sums(values: Column) -> Column:
    """Prefix sums by doubling. Appending one total at a time would copy the array for every element."""
    distances = F.filter(
        F.lit([1 << power for power in range(31)]),
        lambda distance: distance < F.size(values),
    )

    def add_earlier(totals: Column, distance: Column) -> Column:
        return F.transform(
            totals,
            lambda total, i: total + F.coalesce(F.get(totals, i - distance), F.lit(0)),
        )

    return F.aggregate(distances, values, add_earlier)
