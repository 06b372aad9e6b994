import random
import re

import pytest

from askframe.llm.queries import URL_RULES
from askframe.llm.url_filter import (
    SOFT_TERMS,
    STRICT_TERMS,
    Rule,
    Vocabulary,
    classify_urls,
)
from askframe.operators import outer_joins
from tests.llm.corpora import with_conflicting_columns
from tests.support import make_df, collect_sorted_rows

# All URLs in this module are synthetic test data.

RULES_SCHEMA = "verdict string, host string, path string"


def collect_url_verdicts(spark, urls, *columns, **options) -> list[tuple]:
    pages_df = with_conflicting_columns(
        make_df(spark, enumerate(urls), "page_id long, url string")
    )
    return [
        row[1:]
        for row in collect_sorted_rows(
            classify_urls(pages_df, **options), "page_id", *columns
        )
    ]


def test_longest_matching_rule_takes_precedence(spark):
    expected = {
        "https://WWW.Example.NET/en/casino?x=/de/": (
            "www.example.net",
            "/en/casino",
            "example.net/en/",
            "allow",
        ),
        "https://example.net/EN/": ("example.net", "/EN/", "net/", "block"),
        "https://notexample.net/en/": ("notexample.net", "/en/", "net/", "block"),
        "https://example.net?/en/": ("example.net", "", None, "allow"),
        "https://example.net:80/": ("example.net:80", "/", None, "allow"),
        "a://ÄB.org/fr/x://example.com/de/#y": (
            "Äb.org",
            "/fr/x://example.com/de/",
            "org/fr/",
            "allow",
        ),
        "http://example.com/de/\nmore": (
            "example.com",
            "/de/\nmore",
            "example.com/de/",
            "block",
        ),
        "example.net/casino": ("", "", None, "block"),
        "": ("", "", None, "allow"),
        None: ("", "", None, "allow"),
    }
    assert collect_url_verdicts(
        spark, expected, "host", "path", "rule", "verdict", rules=URL_RULES
    ) == list(expected.values())
    tied_rules = [Rule("allow", "a.example"), Rule("block", "A.example")]
    verdicts = collect_url_verdicts(
        spark,
        ["x://a.example/"] * 2,
        "verdict",
        rules=tied_rules,
        vocabulary=Vocabulary((), {}),
    )
    assert verdicts == [("block",)] * 2


def test_blocks_urls_with_one_strict_term_or_multiple_soft_terms(spark):
    expected = {
        "http://a.example/CASINO7": "block",
        "http://a.example/%63asino": "block",
        "http://free-bets.example/": "block",
        "http://essex.example/specialist/freedom-bets": "allow",
        "http://a.example/poker/poker/poker": "allow",
        "http://free-farm.example/": "allow",
        "http://a.example/" + "a/" * 200_000 + "cheap_pills": "block",
    }
    assert [
        verdict for (verdict,) in collect_url_verdicts(spark, expected, "verdict")
    ] == list(expected.values())


def test_hit_counts_match_per_term_regex_search(spark):
    rng = random.Random(1)
    fragments = [*STRICT_TERMS[:3], *SOFT_TERMS, *"-/._s7é" * 8]
    urls = ["".join(rng.choices(fragments, k=12)) for _ in range(300)]

    def count_hits(url: str, terms) -> list[int]:
        return [len(re.findall(rf"(?<![a-zé]){term}(?![a-zé])", url)) for term in terms]

    hit_counts = [
        (count_hits(url, STRICT_TERMS), count_hits(url, SOFT_TERMS)) for url in urls
    ]
    expected = [
        (sum(strict), sum(soft), sum(map(bool, soft))) for strict, soft in hit_counts
    ]
    assert (
        collect_url_verdicts(spark, urls, "strict_hits", "soft_hits", "soft_terms")
        == expected
    )


def test_rule_table_and_rule_list_match_brute_force_reference(spark, monkeypatch):
    monkeypatch.setattr(outer_joins, "MIN_PIECE_ROWS", 20)
    rng = random.Random(2)

    def generate_address(max_parts: int) -> tuple[str, str]:
        labels, segments = (
            rng.choices(["a", "B", "ab", "Ä", ""], k=rng.randint(1, max_parts))
            for _ in range(2)
        )
        return ".".join(labels), "/" + "/".join(segments)

    rules = [(rng.choice(["allow", "block"]), *generate_address(2)) for _ in range(60)]
    rules += [("allow", "tie", "/"), ("block", "TIE", None), ("block", "bare", "")]
    addresses = (
        [generate_address(4) for _ in range(300)]
        + [("x.tie", "/")] * 150
        + [("bare", ""), ("a." * 50_000 + "b", "/a")]
    )
    urls = [f"x://{host}{path}" for host, path in addresses] + [None, ""]
    normalized_rules = [
        (verdict, host.encode().lower().decode(), "/" if path is None else path)
        for verdict, host, path in rules
    ]

    def classify_brute_force(host: str, path: str) -> tuple:
        matches = [
            (
                -len(domain + prefix),
                verdict == "allow",
                domain,
                domain + prefix,
                verdict,
            )
            for verdict, domain, prefix in normalized_rules
            if f".{host.encode().lower().decode()}".endswith(f".{domain}")
            and path.startswith(prefix)
        ]
        return min(matches)[3:] if matches else (None, "allow")

    expected = [classify_brute_force(*address) for address in addresses] + [
        (None, "allow")
    ] * 2
    assert len(set(expected)) > 20
    assert (
        collect_url_verdicts(
            spark, urls, "rule", "verdict", rules=make_df(spark, rules, RULES_SCHEMA)
        )
        == expected
    )
    rule_list = [
        Rule(*(field for field in rule if field is not None)) for rule in rules
    ]
    assert (
        collect_url_verdicts(spark, urls, "rule", "verdict", rules=rule_list)
        == expected
    )


def test_accepts_empty_tables_and_rejects_invalid_rules(spark):
    assert collect_url_verdicts(
        spark,
        ["x://a/casino"],
        "rule",
        "verdict",
        rules=make_df(spark, [], RULES_SCHEMA),
    ) == [(None, "block")]
    assert (
        collect_url_verdicts(
            spark,
            [],
            "verdict",
            rules=make_df(spark, [("block", "a", "/")], RULES_SCHEMA),
        )
        == []
    )
    with pytest.raises(ValueError, match="3 rules"):
        collect_url_verdicts(
            spark,
            [],
            rules=make_df(
                spark,
                [("deny", "a", "/"), (None, "a", "/"), ("block", None, "/")],
                RULES_SCHEMA,
            ),
        )


def test_vocabulary_loads_from_table_and_enforces_max_terms(spark):
    rows = [
        ("Scam", True, None),
        ("scam", False, 0.1),
        ("GOLD", None, 0.7),
        ("gold", False, 0.2),
        ("fast", False, 0.2),
    ]
    rows += [("now", False, None), ("", True, 1.0), (None, True, 1.0)]
    terms_df = make_df(spark, rows, "term string, is_strict boolean, weight double")
    vocabulary = Vocabulary.from_table(terms_df, min_soft_weight=0.9)
    verdicts = collect_url_verdicts(
        spark,
        ["x://scam/", "x://fast-gold/", "x://gold/now"],
        "verdict",
        vocabulary=vocabulary,
    )
    assert verdicts == [("block",), ("block",), ("allow",)]
    with pytest.raises(ValueError, match="more than 3"):
        Vocabulary.from_table(terms_df, max_terms=3)
