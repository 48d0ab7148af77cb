"""Tests for URL filtering and host reputation. All hosts and pages in this file are synthetic."""

import numpy as np
import pytest
from pyspark.sql import functions as F

from forecast_lake.llm.host_reputation import (
    MULTI_LABEL_SUFFIXES,
    domain_and_suffix,
    compute_host_reputation,
)
from forecast_lake.llm.queries import URL_RULES, url_verdicts
from forecast_lake.llm.url_filter import filter_urls, is_junk_page
from tests.llm.corpus import generate_text, with_conflicting_columns

PAGE_SCHEMA = {"page_id": "bigint", "url": "string", "bad": "boolean"}


def test_parses_urls_and_applies_longest_matching_rule(frame):
    cases = {
        "https://WWW.Example.ORG/es/É?x=/": (
            "www.example.org",
            "/es/É",
            "example.org/es/",
            "block",
        ),
        "http://example.org/en/12#a?b": (
            "example.org",
            "/en/12",
            "example.org/en/1",
            "block",
        ),
        "http://notexample.org/es/": ("notexample.org", "/es/", "org/", "allow"),
        "http://example.org?to=a://b/c": ("example.org", "", None, "allow"),
        "x://com/de/\n"
        + "y" * 10**5: ("com", "/de/\n" + "y" * 10**5, "com/de/", "block"),
        "http://É.com/DE/": ("É.com", "/DE/", None, "allow"),
        "example.org/es/": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    pages = with_conflicting_columns(
        frame(PAGE_SCHEMA, [(None, url, None) for url in cases] * 2)
    )
    rows = filter_urls(pages, F.col("bad"), URL_RULES).collect()
    assert len(rows) == 2 * len(cases)
    assert {
        row.url: (row.host, row.path, row.rule, row.verdict) for row in rows
    } == cases
    assert {row.bad_rate for row in rows} == {0.5}


def get_verdicts_by_host(frame, host_counts):
    """Return verdicts by host for two homogeneous domains, unseen hosts and those in ``host_counts``."""
    for domain, n_bad in (("fine", 1), ("farm", 19)):
        host_counts |= {f"h{n}.{domain}.test": (n_bad, 20) for n in range(8)}
    rows = [
        (0, f"http://new.{domain}.test/", None)
        for domain in ("fine", "farm", "unknown")
    ]
    for host, (n_bad, n_pages) in host_counts.items():
        rows += [(n, f"http://{host}/{n}", n < n_bad) for n in range(n_pages)]
    verdicts_df = filter_urls(
        frame(PAGE_SCHEMA, rows), F.col("bad"), {"h0.farm.test/": "allow"}
    )
    return {row.host: row for row in verdicts_df.collect()}


def test_host_with_few_pages_inherits_verdict_of_homogeneous_domain(frame):
    verdicts = get_verdicts_by_host(frame, {"once.fine.test": (1, 1)})
    blocked = {host for host, row in verdicts.items() if row.verdict == "block"}
    assert blocked == {"new.farm.test", *(f"h{n}.farm.test" for n in range(1, 8))}


def test_host_with_many_pages_overrides_and_weakens_domain_prior(frame):
    verdicts = get_verdicts_by_host(
        frame, {"hacked.fine.test": (900, 1000), "honest.farm.test": (2, 200)}
    )
    blocked = {host for host, row in verdicts.items() if row.verdict == "block"}
    assert blocked == {"hacked.fine.test", *(f"h{n}.farm.test" for n in range(1, 8))}
    clean_rate, unknown_rate, spam_rate = (
        verdicts[f"new.{domain}.test"].bad_rate
        for domain in ("fine", "unknown", "farm")
    )
    assert clean_rate < unknown_rate < spam_rate


def test_shrinkage_error_is_close_to_error_with_true_prior(frame):
    rng = np.random.default_rng(0)
    true_rates = rng.beta(2, 6, 400)
    bad_counts = rng.binomial(10, true_rates)
    rows = [
        (f"{host:03}.one.test", bool(n < bad_counts[host]))
        for host in range(400)
        for n in range(10)
    ]
    outcomes_df = frame({"host": "string", "bad": "boolean"}, rows)
    reputation_pdf = compute_host_reputation(outcomes_df).orderBy("host").toPandas()

    estimates = (reputation_pdf.bad_rate, bad_counts / 10, (bad_counts + 2) / 18)
    shrinkage_mse, raw_mse, oracle_mse = (
        np.mean((estimate - true_rates) ** 2) for estimate in estimates
    )
    assert (
        shrinkage_mse == pytest.approx(oracle_mse, rel=0.05)
        and shrinkage_mse < 0.7 * raw_mse
    )
    assert np.mean(true_rates > reputation_pdf.bad_rate_bound) > 0.93


def test_extracts_registered_domain_and_suffix(frame):
    cases = {
        "a.b.example.co.uk": ("example.co.uk", "co.uk"),
        "me@www.example.com.:8080": ("example.com", "com"),
        "192.0.2.1:80": ("192.0.2.1", ""),
        "localhost": ("localhost", "localhost"),
    }
    hosts_df = frame({"host": "string"}, zip(cases))
    rows = hosts_df.select(
        "host", *domain_and_suffix(F.col("host"), MULTI_LABEL_SUFFIXES)
    ).collect()
    assert {row[0]: row[1:] for row in rows} == cases


def test_junk_detection_uses_visible_text(frame):
    cases = {
        f"<script>casino('</p>')</script><!-- pills --><p>{generate_text(0, 100_000, 10**6)}</p>": False,
        "<p>a### b$$$ c*** d</p>": True,
        "<p>" + "buy " * 50: True,
        "<p>the best Casino in town</p>": True,
        "<br><style>p { }": None,
        None: None,
    }
    result_df = frame({"html": "string"}, zip(cases)).select(
        "html", is_junk_page(F.col("html"))
    )
    assert dict(result_df.collect()) == cases


def test_junk_detection_ignores_only_full_matches_of_page_hostname(frame):
    cases = {
        ("http://casino.test/", "&copy; CASINO.test, see casino.test."): False,
        ("http://me@WWW.Casino.test.:80/", "www.casino.test or casino.test"): False,
        ("http://casino.test/", "casino.test is a casino"): True,
        ("http://casino.test/", "see my-casino.test"): True,
        ("http://casino.test/", "see casino.test.example"): True,
        ("http://casino.test/", "the casino test"): True,
        ("http://plain.test/", "see casino.test"): True,
        ("http://(é[\\E*/", "plain words"): False,
        (None, "see casino.test"): True,
        (None, "some plain words ###"): False,
        ("http://casino.test/", "<p>casino.test</p>"): None,
    }
    pages = frame({"url": "string", "html": "string"}, cases)
    rows = pages.withColumn("bad", is_junk_page(F.col("html"), F.col("url"))).collect()
    assert {(row.url, row.html): row.bad for row in rows} == cases


def test_hosts_are_blocked_by_content_not_hostname(frame, tmp_path):
    spam_by_host = {
        "casino-history.test": "",
        "plain.test": "",
        "shop.test": "cheap pills",
    }
    rows = [
        (
            n,
            f"http://{host}/{n}",
            f"<p>{generate_text(n, 80)} {spam_text}</p><footer>&copy; {host}</footer>",
        )
        for host, spam_text in spam_by_host.items()
        for n in range(20)
    ]
    pages = frame({"page_id": "bigint", "url": "string", "html": "string"}, rows)
    pages.write.parquet(str(tmp_path / "pages.parquet"))
    verdicts = url_verdicts(pages.sparkSession, str(tmp_path)).collect()
    assert len(verdicts) == len(rows)
    assert {row.host for row in verdicts if row.verdict == "block"} == {"shop.test"}


def test_empty_input_returns_no_verdicts(frame):
    assert filter_urls(frame(PAGE_SCHEMA, []), F.col("bad")).collect() == []
