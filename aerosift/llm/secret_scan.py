"""Detect secrets and related credential components, using only the DataFrame API.

A credential has up to three components: an identifier, a secret and an endpoint. Strong patterns are always reported.
Weak patterns, such as user names and URLs, produce many false positives, so they are reported only when a
complementary component is nearby.
"""

from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from aerosift.llm.corpus import doc_id, sanitize_text
from aerosift.storage.scratch import Workspace, materialize


class Pattern(NamedTuple):
    """A detection rule for one ``kind`` of match, with its ``role`` in a credential.

    If ``hints`` is set, only texts containing one of those literals are searched. If ``check`` is set, matches that
    fail that regex are dropped.
    """

    kind: str
    role: str
    regex: str
    strong: bool = False
    hints: tuple[str, ...] = ()
    check: str | None = None


_ASSIGNMENT = r"""["']?\x20*[:=]\x20*["']?"""
_SECRET_NAME = rf"(?i:password|passwd|secret|token|api_?key){_ASSIGNMENT}"
_WEAK_SECRET_NAMES = (
    "pass(?:word|wd|phrase)?|pwd?|pin|secret|token|auth|(?:account|access|secret)?key"
)
_USER_NAMES = (
    "user(?:_?name|[_ ]?id)?|uid|login|account(?:_?name)?|(?:client|app|key)_?id"
)
_VALUE_CHAR = "[A-Za-z0-9+/_.=-]"
# A long run of Base64 characters that is not part of a URL.
_BLOB = "(?<![A-Za-z0-9+/_.%-])[A-Za-z0-9+/_-]{32,}+={0,2}"
_ASSIGNMENT_OPERATORS = (":", "=")


def _build_assignment_pattern(name_regex: str, value_regex: str) -> str:
    return rf"(?<![A-Za-z0-9])(?i:{name_regex}){_ASSIGNMENT}{value_regex}"


PATTERNS = (
    Pattern(
        "assign",
        "secret",
        f"{_SECRET_NAME}{_VALUE_CHAR}+",
        True,
        _ASSIGNMENT_OPERATORS,
        f"^{_SECRET_NAME}{_VALUE_CHAR}{{6}}",
    ),
    Pattern("access", "identifier", "AKIA[A-Z0-9]{16,}", True, ("AKIA",)),
    Pattern("hex", "secret", "[0-9a-f]{24,}", True),
    Pattern(
        "user",
        "identifier",
        _build_assignment_pattern(_USER_NAMES, r"[\w.@-]*\w"),
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Pattern(
        "weak_assign",
        "secret",
        _build_assignment_pattern(_WEAK_SECRET_NAMES, r"""[^\s"';,]{3,}"""),
        hints=_ASSIGNMENT_OPERATORS,
    ),
    Pattern("blob", "secret", _BLOB, check="^(?=.*[a-z])(?=.*[A-Z])(?=.*[0-9+/])"),
    Pattern(
        "url_login", "secret", r"(?<=://)[^\s:/@]++:[^\s/@]++(?=@)", hints=("://",)
    ),
    Pattern(
        "url",
        "endpoint",
        r"(?<![A-Za-z])[a-z]{2,12}://(?:[^\s/@]++@)?[\w.-]*\w(?::[0-9]+)?",
        hints=("://",),
    ),
    Pattern(
        "host",
        "endpoint",
        _build_assignment_pattern(
            "host(?:name)?|server|endpoint", r"(?![a-z]+://)[\w.:-]*\w"
        ),
        hints=_ASSIGNMENT_OPERATORS,
    ),
)
STRONG_KINDS = tuple(pattern.kind for pattern in PATTERNS if pattern.strong)

# An empty line or a section header ends a scope.
_SCOPE_END = Pattern("scope_end", "none", r"\n[ \t\r]*+(?=\n|\[[\w .-]++\][ \t\r]*+\n)")


def find_secrets(docs: DataFrame, reach: int = 300) -> DataFrame:
    """Return each row's ``doc_id`` and detected ``spans``, with fields ``kind``, ``start``, ``end`` and ``weak``.

    Offsets are in code points and ends are exclusive. Spans are sorted by start, then by order in ``PATTERNS``. Within
    a kind, matches are leftmost and non-overlapping. A weak secret requires an identifier or endpoint, and a weak
    identifier or endpoint requires a secret, in the same paragraph and within ``reach`` code points. A weak match
    that overlaps a strong match with the same role is redundant and is dropped.

    Null or empty texts have no spans, and rows with null or duplicate ids are scanned independently. Texts are never
    truncated, other columns are ignored, and empty input produces an empty result.
    """
    matches = F.concat(
        *(
            _extract_matches(index, pattern)
            for index, pattern in enumerate([*PATTERNS, _SCOPE_END])
        )
    )
    sanitized = docs.select(doc_id(), sanitize_text())
    scanned = sanitized.select(
        F.monotonically_increasing_id().alias("number"),
        "doc_id",
        matches.alias("matches"),
    )
    with Workspace(docs.sparkSession) as workspace:
        scanned = workspace.store(scanned)
        candidates = workspace.store(_locate_matches(scanned))
        findings = candidates.filter("strong").unionByName(
            _find_paired_weak_matches(candidates, reach)
        )
        sorted_spans = F.sort_array(
            F.collect_list(F.struct("start", "pattern", "kind", "end", "strong"))
        )
        spans = findings.groupBy("number").agg(sorted_spans.alias("spans"))
        spans_sql = "transform(coalesce(spans, array()), s -> struct(s.kind, s.start, s.end, NOT s.strong AS weak))"
        return materialize(
            scanned.join(spans, "number", "left").selectExpr(
                "doc_id", f"{spans_sql} AS spans"
            )
        )


def _extract_matches(pattern_index: int, pattern: Pattern) -> Column:
    """Extract a pattern's matches in order, each with its length and the length of the gap preceding it."""
    text = F.col("text")

    def build_match_struct(match: Column, gap: Column) -> Column:
        is_valid = match.rlike(pattern.check) if pattern.check else match.isNotNull()
        lengths = F.length(gap).alias("skipped"), F.length(match).alias("length")
        return F.struct(
            F.lit(pattern_index).alias("pattern"), *lengths, is_valid.alias("passes")
        )

    passes_prefilter = F.lit(not pattern.hints)
    for hint in pattern.hints:
        passes_prefilter |= text.contains(hint)
    matches = F.zip_with(
        F.regexp_extract_all(text, F.lit(pattern.regex), 0),
        F.split(text, pattern.regex),
        build_match_struct,
    )
    return F.when(passes_prefilter & text.rlike(pattern.regex), matches).otherwise(
        F.array()
    )


def _locate_matches(scanned: DataFrame) -> DataFrame:
    """Return one row per valid match, with its start and end offsets and scope index."""
    matches = scanned.select(
        "number", F.posexplode("matches").alias("place", "match")
    ).select("*", "match.*")
    end = F.sum(F.col("skipped") + F.col("length")).over(
        Window.partitionBy("number", "pattern").orderBy("place")
    )
    valid_matches = (
        matches.repartition("number").withColumn("end", end).filter("passes")
    )
    pattern_cols = {
        name: F.array(
            *(F.lit(getattr(pattern, name)) for pattern in [*PATTERNS, _SCOPE_END])
        )[F.col("pattern")]
        for name in ("kind", "role", "strong")
    }
    candidates = valid_matches.selectExpr(
        "number", "pattern", "end - length AS start", "end"
    ).withColumns(pattern_cols)
    is_scope_end = F.col("kind") == _SCOPE_END.kind
    scope = F.count_if(is_scope_end).over(Window.partitionBy("number").orderBy("start"))
    return candidates.withColumn("scope", scope).filter(~is_scope_end)


def _find_paired_weak_matches(candidates: DataFrame, reach: int) -> DataFrame:
    """Return weak matches that have a complementary match nearby and overlap no strong match with the same role.

    The range join uses bins about ``reach`` code points wide, so each match is compared only with nearby matches.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        bins_sql = f"sequence(greatest(start - {margin}, 0) div {reach + 1}, (end + {margin}) div {reach + 1})"
        return df.selectExpr("*", f"explode({bins_sql}) AS cell")

    weak = explode_bins(candidates.filter("NOT strong"), reach).alias("weak")
    others = explode_bins(candidates, 0).alias("other")
    distance_sql = "greatest(weak.start - other.end, other.start - weak.end)"
    nearby_pairs = weak.join(others, ["number", "scope", "cell"]).filter(
        f"{distance_sql} <= {reach}"
    )
    flagged_matches = nearby_pairs.groupBy(
        *(f"weak.{name}" for name in candidates.columns)
    ).agg(
        F.expr(
            "bool_or((weak.role = 'secret') != (other.role = 'secret')) AS completed"
        ),
        F.expr(
            f"bool_or(other.strong AND other.role = weak.role AND {distance_sql} < 0) AS covered"
        ),
    )
    return flagged_matches.filter("completed AND NOT covered").select(
        candidates.columns
    )
