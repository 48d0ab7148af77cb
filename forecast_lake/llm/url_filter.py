"""Allow or block URLs by rule or host reputation, using only DataFrame operations."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from forecast_lake.llm.expressions import (
    let,
    lower_ascii,
    text_or_empty,
    split_into_words,
)
from forecast_lake.llm.host_reputation import normalize_host, compute_host_reputation
from forecast_lake.llm.joins import salted_join
from forecast_lake.scratch import materialize

# Words that flag a page as spam if they appear anywhere in its visible text.
SPAM_WORDS = (
    "bets",
    "casino",
    "escort",
    "payday",
    "pills",
    "porn",
    "spam",
    "viagra",
    "xxx",
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
_MARKUP_PATTERN = (
    r"(?is)<(script|style)\b.*?(?:</\1\s*>|\z)|<!--.*?(?:-->|\z)|<[^<>]*+>"
)


def filter_urls(
    pages: DataFrame,
    is_bad: Column,
    rules: Mapping[str, str] | None = None,
    max_bad_rate: float = 0.5,
) -> DataFrame:
    """Allow or block each ``page_id`` and ``url``, given ``is_bad`` labels (null if unlabelled).

    ``rules`` maps a host and path, such as ``example.org/es/``, to ``allow`` or ``block``. A rule
    matches its host and all subdomains if its path is a prefix of the URL's path, and the longest
    rule takes precedence. A URL with no matching rule is blocked if the lower bound of its host's
    bad-page rate exceeds ``max_bad_rate``, so a host is never blocked just for being unknown.

    Returns, for each input row, ``page_id``, ``url``, ``host``, ``path``, ``rule``, ``verdict``,
    ``bad_rate`` and ``bad_rate_bound``. A URL that is null or lacks ``://`` has an empty host and
    path; such pages are scored together. Duplicate rows each count toward the host's reputation.
    """
    url = text_or_empty("url")
    parsed = materialize(
        pages.select(
            "page_id",
            F.col("url").cast("string"),
            lower_ascii(F.regexp_extract(url, _URL_PATTERN, 1)).alias("host"),
            F.regexp_extract(url, _URL_PATTERN, 2).alias("path"),
            is_bad.cast("boolean").alias("bad"),
        )
    )
    hosts = materialize(compute_host_reputation(parsed).drop("labelled", "bad"))
    scored = salted_join(
        parsed, hosts, ["host"], count="pages", spread=F.struct("page_id", "url")
    )
    with_rule = scored.withColumn(
        "fit", _match_longest_rule(F.col("host"), F.col("path"), rules or {})
    )
    reputation_verdict = F.when(
        F.col("bad_rate_bound") > max_bad_rate, "block"
    ).otherwise("allow")
    verdict = F.coalesce("fit.verdict", reputation_verdict).alias("verdict")
    return with_rule.select(
        "page_id",
        "url",
        "host",
        "path",
        "fit.rule",
        verdict,
        "bad_rate",
        "bad_rate_bound",
    )


def is_junk_page(html: Column, url: Column | None = None) -> Column:
    """Return a weak junk label for unlabelled crawls, or null for a page with no visible words.

    A page is junk if its visible text has a high symbol-to-word ratio, has low lexical diversity,
    or contains one of the ``SPAM_WORDS``. Individual errors matter little, since labels are
    aggregated by host. If ``url`` is given, the page's own host name is removed from the text;
    otherwise a name in every footer would count against the host again on each page.
    """

    def classify(text: Column, words: Column) -> Column:
        is_symbol_heavy = 4 * F.regexp_count(text, F.lit("[#*$%|!]+")) > F.size(words)
        is_repetitive = F.size(F.array_distinct(words)) < F.sqrt(F.size(words))
        has_spam_word = text.rlike(rf"(?i)\b(?:{'|'.join(SPAM_WORDS)})\b")
        return F.when(
            F.size(words) > 0, is_symbol_heavy | is_repetitive | has_spam_word
        )

    visible_text = F.regexp_replace(html, _MARKUP_PATTERN, " ")
    return let(
        visible_text if url is None else _remove_host_mentions(visible_text, url),
        lambda text: let(split_into_words(text), lambda words: classify(text, words)),
    )


def _remove_host_mentions(text: Column, url: Column) -> Column:
    """Remove standalone mentions of the URL's host, with or without ``www.``, from the text."""
    host = F.regexp_replace(
        normalize_host(F.regexp_extract(url, _URL_PATTERN, 1)), r"(?i)\Awww\.", ""
    )
    escaped_host = F.regexp_replace(host, r"\p{Punct}", r"\\$0")
    pattern = F.concat(
        F.lit(r"(?i)(?<![\w.-])(?:www\.)?"), escaped_host, F.lit(r"(?!\.?[\w-])")
    )
    return F.when(host != "", F.regexp_replace(text, pattern, F.lit(" "))).otherwise(
        text
    )


def _match_longest_rule(host: Column, path: Column, rules: Mapping[str, str]) -> Column:
    """Return a struct of the longest matching ``rule`` and its ``verdict``. Block wins ties."""
    no_rule = F.lit(None).cast("struct<rule: string, verdict: string>")
    cases = []
    for rule, verdict in sorted(
        rules.items(), key=lambda r: (len(r[0]), r[1], r[0]), reverse=True
    ):
        if verdict not in ("allow", "block"):
            raise ValueError(f"rule {rule!r} must allow or block, not {verdict!r}")
        rule_host, slash, rule_path = rule.partition("/")
        is_match = (
            (host == rule_host) | host.endswith(f".{rule_host}")
        ) & path.startswith(slash + rule_path)
        cases.append(
            F.when(
                is_match,
                F.struct(F.lit(rule).alias("rule"), F.lit(verdict).alias("verdict")),
            )
        )
    return F.coalesce(*cases, no_rule)
