"""Detect and redact credentials using only built-in Spark functions.

Matches from the three *base* detectors are always reported. Other matches, such as a username, a
host or a random-looking string, are harmless on their own. These *weak* matches are reported only
if an interval join finds the rest of a credential nearby, in the same paragraph or configuration
section.

A cheap prefilter skips texts that cannot contain a finding, so those are never shuffled. For the
remaining texts, only offsets are joined, once per distinct text.
"""

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_append,
    array_join,
    array_prepend,
    arrays_zip,
    bool_or,
    coalesce,
    col,
    collect_list,
    count_if,
    explode,
    expr,
    floor,
    greatest,
    inline,
    length,
    lit,
    make_valid_utf8,
    octet_length,
    posexplode,
    regexp_extract_all,
    sequence,
    sha2,
    sort_array,
    split,
    struct,
    transform,
    unhex,
    when,
    zeroifnull,
    zip_with,
)

from beatbook.llm.rows import pack_rows, unpack_rows
from beatbook.operators.skew import join_lookup
from beatbook.workspace import materialize, release_materialized

PROXIMITY_WINDOW = 200
PLACEHOLDER = "[REDACTED]"


@dataclass(frozen=True)
class Detector:
    """A regex detector for one component of a credential.

    `pattern` has a single capture group, which holds the value and ends the match. Base findings
    span the full match; weak findings span only the value.
    """

    name: str
    role: str
    evidence: int
    pattern: str
    min_length: int = 1


_ASSIGN_OPERATOR = r"""["']?\x20*[:=]\x20*["']?"""
_VALUE_CHAR = r"[A-Za-z0-9+/_.=-]"
_TOKEN_CHAR = r"[A-Za-z0-9+/_-]"

_ASSIGN = Detector(
    "assign",
    "secret",
    3,
    rf"(?i:password|passwd|secret|token|api_?key){_ASSIGN_OPERATOR}({_VALUE_CHAR}+)",
    6,
)
_ACCESS = Detector("access", "identifier", 3, r"(AKIA[A-Z0-9]{16,})")
_HEX = Detector("hex", "secret", 2, r"([0-9a-f]{24,})")
_LOGIN = Detector(
    "login",
    "identifier",
    2,
    r"(?:(?<![A-Za-z])(?i:user_?name|user|login|uid|account_?(?:name|sid)|(?:client|app|key)_?id)"
    rf"{_ASSIGN_OPERATOR}|://(?=[\w.%+-]+:[^\s/@]+@))([\w.@%+-]*\w)",
)
_PASSPHRASE = Detector(
    "passphrase",
    "secret",
    3,
    r"(?:(?<![A-Za-z])(?i:pass(?:word|wd|phrase)?|pwd|pin|(?:secret|access|account)_?key)"
    rf"""{_ASSIGN_OPERATOR}|://[\w.%+-]*:(?=[^\s/@]+@))([^\s"',;@]+)""",
)
_OPAQUE = Detector(
    "opaque",
    "secret",
    2,
    rf"(?<![\w+/.-])(?={_TOKEN_CHAR}{{20}})(?={_TOKEN_CHAR}*\d)(?={_TOKEN_CHAR}*[a-z])(?={_TOKEN_CHAR}*[A-Z])"
    rf"({_TOKEN_CHAR}+={{0,2}})",
)
_ENDPOINT = Detector(
    "endpoint",
    "endpoint",
    1,
    rf"(?:(?<![A-Za-z])(?i:host_?name|host|server|endpoint){_ASSIGN_OPERATOR}(?![\w+.-]+://)"
    r"|://(?:[^\s/@]+@)?)([\w.-]*\w(?::\d+)?)",
)
# A blank line or a section heading such as [default] begins a new scope.
_BREAK = Detector(
    "break", "break", 0, r"(\n)(?=[\x20\t\r]*(?:\n|\[[^\]\n]+\][\x20\t\r]*\n))"
)

BASE_DETECTORS = (_ASSIGN, _ACCESS, _HEX)
_DETECTORS = (*BASE_DETECTORS, _LOGIN, _PASSPHRASE, _OPAQUE, _ENDPOINT, _BREAK)
# Threshold for a weak match: its evidence plus that of the strongest nearby match per other role.
_MIN_EVIDENCE_SCORE = 4

_OFFSET_FIELDS = ["start", "end", "byte_start", "byte_end"]
_FINDINGS_SCHEMA = f"array<struct<kind: string, {', '.join(f'{name}: bigint' for name in _OFFSET_FIELDS)}>>"


def _may_contain_secret(text: Column) -> Column:
    """Prefilter on the patterns of which at least one must match to produce any finding."""
    assignment_pattern = "|".join(
        detector.pattern for detector in (_ASSIGN, _LOGIN, _PASSPHRASE)
    )
    has_assignment = (text.contains(":") | text.contains("=")) & text.rlike(
        assignment_pattern
    )
    return (
        text.contains("AKIA") | has_assignment | text.rlike(_HEX.pattern)
    ).eqNullSafe(True)


def _match_lengths(text: Column, detector: Detector) -> Column:
    """Return the lengths of each match, the gap since the previous match, and the captured value."""

    def get_lengths(substrings: Column) -> Column:
        return transform(
            substrings,
            lambda substring: struct(
                length(substring).alias("chars"), octet_length(substring).alias("bytes")
            ),
        )

    matches = arrays_zip(
        get_lengths(split(text, detector.pattern)).alias("gap"),
        get_lengths(regexp_extract_all(text, lit(detector.pattern), 0)).alias("whole"),
        get_lengths(regexp_extract_all(text, lit(detector.pattern), 1)).alias("value"),
    )
    matches_or_null = when(text.rlike(detector.pattern), matches)
    return struct(
        lit(_DETECTORS.index(detector)).alias("kind"), matches_or_null.alias("matches")
    )


def _detector_attribute(attribute: str) -> Column:
    return lit([getattr(detector, attribute) for detector in _DETECTORS])[col("kind")]


def _is_base_detector(kind_col: str = "kind") -> Column:
    return col(kind_col) < len(BASE_DETECTORS)


def _parts(texts: DataFrame) -> DataFrame:
    """Return each candidate match's kind, offsets and scope. Offsets are cumulative lengths."""
    detector_window = Window.partitionBy("digest", "kind").orderBy("pos")
    text_window = Window.partitionBy("digest").orderBy("start")
    span_length = when(_is_base_detector(), col("whole")).otherwise(col("value"))
    is_break = col("kind") == _DETECTORS.index(_BREAK)

    def end_offset(unit: str) -> Column:
        return F.sum(col("gap")[unit] + col("whole")[unit]).over(detector_window)

    return (
        texts.select(
            "digest",
            array(*(_match_lengths(col("text"), detector) for detector in _DETECTORS)),
        )
        .toDF("digest", "kinds")
        .dropDuplicates(["digest"])
        .select("digest", inline("kinds"))
        .select("digest", "kind", posexplode("matches"))
        .select("digest", "kind", "pos", "col.*")
        .filter("whole IS NOT NULL")
        .withColumns({"end": end_offset("chars"), "byte_end": end_offset("bytes")})
        .withColumn("start", col("end") - span_length["chars"])
        .withColumn("byte_start", col("byte_end") - span_length["bytes"])
        .filter(col("value.chars") >= _detector_attribute("min_length"))
        .withColumn("scope", count_if(is_break).over(text_window))
        .filter(~is_break)
        .select("digest", "scope", "kind", *_OFFSET_FIELDS)
    )


def _confirm_weak_matches(matches: DataFrame, max_gap: int) -> DataFrame:
    """Return weak matches with enough evidence within `max_gap` that no base finding covers.

    The interval join uses bins of width `max_gap`. Matches from the same detector never overlap, so
    each bin holds only a few of them, regardless of how many the text contains.
    """

    def explode_bins(df: DataFrame, margin: int) -> DataFrame:
        lower = col("start") - margin
        upper = col("end") + margin
        bins = sequence(floor(lower / max_gap), floor(upper / max_gap))
        return df.withColumn("bin", explode(bins))

    matches = matches.withColumns(
        {
            "role": _detector_attribute("role"),
            "evidence": _detector_attribute("evidence"),
        }
    )
    join_keys = ["digest", "scope", "bin"]
    other = struct("kind", "role", "evidence", "start", "end").alias("other")
    gap = greatest(col("other.start") - col("end"), col("start") - col("other.end"))
    is_supporting = gap.between(0, max_gap) & (col("other.role") != col("role"))
    is_covered = _is_base_detector("other.kind") & expr(
        "other.start <= start AND end <= other.end"
    )
    supporting_evidence = when(is_supporting, col("other.evidence"))
    support = sum(
        zeroifnull(F.max(when(col("other.role") == role, supporting_evidence)))
        for role in ("identifier", "secret", "endpoint")
    )
    return (
        explode_bins(matches.filter(~_is_base_detector()), max_gap)
        .join(explode_bins(matches, 0).select(*join_keys, other), join_keys)
        .groupBy(*matches.columns)
        .agg(support.alias("support"), bool_or(is_covered).alias("is_covered"))
        .filter(
            (col("evidence") + col("support") >= _MIN_EVIDENCE_SCORE)
            & ~col("is_covered")
        )
    )


def _scan(documents: DataFrame, max_gap: int) -> tuple[DataFrame, DataFrame]:
    """Return the rows skipped by the prefilter, and the rest as packed rows with `findings`."""
    is_candidate = _may_contain_secret(col("text"))
    candidates = pack_rows(
        documents.filter(is_candidate), digest=unhex(sha2("text", 256))
    )
    candidates = materialize(candidates, "suspects").withColumn(
        "text", make_valid_utf8("row.text")
    )
    matches = materialize(_parts(candidates), "credential-parts")

    finding = struct(_detector_attribute("name").alias("kind"), *_OFFSET_FIELDS).alias(
        "finding"
    )
    sorted_findings = sort_array(collect_list(struct("start", "kind", finding)))[
        "finding"
    ]
    findings_by_digest = (
        matches.filter(_is_base_detector())
        .union(_confirm_weak_matches(matches, max_gap).select(*matches.columns))
        .groupBy("digest")
        .agg(sorted_findings.alias("findings"))
    )
    findings_by_digest = materialize(findings_by_digest, "findings")
    release_materialized(matches)
    scanned = join_lookup(candidates, findings_by_digest, ["digest"], "left")
    findings = coalesce("findings", array().cast(_FINDINGS_SCHEMA))
    return documents.filter(~is_candidate), scanned.withColumn("findings", findings)


def find_secrets(documents: DataFrame, max_gap: int = PROXIMITY_WINDOW) -> DataFrame:
    """Scan each full `text` and add its `findings`, ordered by start and then by kind.

    Each finding has a `kind`, a `start` and exclusive `end` in code points, and the same offsets in
    UTF-8 bytes. Matches of the same kind are leftmost and non-overlapping; different kinds may
    overlap. Matches support each other only if at most `max_gap` characters apart. Null or empty
    text has no findings, and a row's findings depend only on its text.
    """
    clean, scanned = _scan(documents, max_gap)
    no_findings = array().cast(_FINDINGS_SCHEMA)
    return unpack_rows(pack_rows(clean), findings=no_findings).union(
        unpack_rows(scanned, findings="findings")
    )


def _redact_text(text: Column, findings: Column, placeholder: str) -> Column:
    """Replace findings with `placeholder`, slicing bytes to avoid rescanning the preceding text."""

    def get_unredacted_segments(starts: Column, ends: Column, data: Column) -> Column:
        # With both arrays sorted, no finding covers the text between the n-th end and next start.
        return zip_with(
            array_prepend(ends, lit(-1).cast("bigint")),
            array_append(starts, length(data).cast("bigint") + 1),
            lambda end, start: when(
                end < start, F.substring(data, end + 1, start - greatest(end, lit(0)))
            ).cast("string"),
        )

    ends = sort_array(findings["byte_end"])
    # The one-element array makes Spark cast the text once instead of once per finding.
    segments = transform(
        array(text.cast("binary")),
        lambda data: get_unredacted_segments(findings["byte_start"], ends, data),
    )
    return array_join(segments[0], placeholder)


def redact_secrets(
    documents: DataFrame,
    placeholder: str = PLACEHOLDER,
    max_gap: int = PROXIMITY_WINDOW,
) -> DataFrame:
    """Return all rows, replacing each `find_secrets` finding in `text` with `placeholder`.

    Overlapping or adjacent findings are merged into one placeholder. Null text stays null.
    """
    clean, scanned = _scan(documents, max_gap)
    text = _redact_text(col("text"), col("findings"), placeholder)
    return clean.union(
        unpack_rows(scanned.withColumn("row", col("row").withField("text", text)))
    )
