import functools
import random
import re

import pyarrow.parquet as pq
import pytest

from askframe.functions.stemming import english_stem
from askframe.operators.phrase_search import STOP_WORDS, PhraseIndex
from askframe.plans.rental.catalogue import SAVED_PHRASES, film_phrase_search
from tests.support import evaluate, make_df, collect_sorted_rows, sample_dir

# Words and their stems under the published Porter2 algorithm.
KNOWN_STEMS = """
    consigned:consign consignment:consign consistency:consist consistently:consist consolation:consol
    consolatory:consolatori consolidating:consolid consolingly:consol conspicuously:conspicu conspiracy:conspiraci
    conspirators:conspir constables:constabl constancy:constanc knackeries:knackeri knaves:knave kneeled:kneel
    knightly:knight knitting:knit knives:knive generously:generous communism:communism ties:tie cries:cri gas:gas
    gaps:gap kiwis:kiwi hoping:hope hopping:hop luxuriated:luxuri agreed:agre feed:feed by:by say:say cry:cri
    skies:sky dying:die news:news innings:inning succeeds:succeed ferries:ferri ferry:ferri yellow:yellow
    controlling:control relational:relat sensibility:sensibl caresses:caress virus:virus cafés:café
"""
STEP_2 = """
    tional:tion enci:ence anci:ance abli:able entli:ent izer:ize ization:ize ational:ate ation:ate ator:ate alism:al
    aliti:al alli:al fulness:ful ousli:ous ousness:ous iveness:ive iviti:ive biliti:ble bli:ble ogi:og fulli:ful
    lessli:less li:
"""
STEP_3 = "tional:tion ational:ate alize:al icate:ic iciti:ic ical:ic ful: ness: ative:"
STEP_4 = "al: ance: ence: er: ic: able: ible: ant: ement: ment: ent: ism: ate: iti: ous: ive: ize: ion:"
STEM_EXCEPTIONS = """
    skis:ski skies:sky dying:die lying:lie tying:tie idly:idl gently:gentl ugly:ugli early:earli only:onli singly:singl
    sky:sky news:news howe:howe atlas:atlas cosmos:cosmos bias:bias andes:andes
"""


@functools.cache
def pairs(listing):
    return dict(pair.split(":") for pair in listing.split())


@functools.cache
def plain_stem(word):
    """Stem a word with a reference Porter2 implementation, computing the R1 and R2 offsets up front."""
    if len(word) < 3 or word in pairs(STEM_EXCEPTIONS):
        return pairs(STEM_EXCEPTIONS).get(word, word)
    word = re.sub("(^|[aeiouy])y", r"\1Y", word)
    boundaries = [match.end() for match in re.finditer("[aeiouy][^aeiouy]", word)] + [
        len(word)
    ]
    r1 = (
        match.end()
        if (match := re.match("gener|commun|arsen", word))
        else boundaries[0]
    )
    r2 = next((boundary for boundary in boundaries if boundary >= r1 + 2), len(word))

    def split_suffix(suffixes):
        suffix = max(
            (candidate for candidate in suffixes if word.endswith(candidate)),
            key=len,
            default="",
        )
        return word.removesuffix(suffix), suffix

    def ends_with_short_syllable(stem):
        return re.search("[^aeiouy][aeiouy][^aeiouywxY]$|^[aeiouy][^aeiouy]$", stem)

    base, suffix = split_suffix(["sses", "ied", "ies", "us", "ss", "s"])
    if suffix in ("sses", "ied", "ies"):
        word = base + ("ss" if suffix == "sses" else "i" if len(base) > 1 else "ie")
    elif suffix == "s" and re.search("[aeiouy]", base[:-1]):
        word = base
    if word in "inning outing canning herring earring proceed exceed succeed".split():
        return word

    base, suffix = split_suffix(["eed", "eedly", "ed", "edly", "ing", "ingly"])
    if suffix.startswith("eed"):
        word = base + "ee" if len(base) >= r1 else word
    elif suffix and re.search("[aeiouy]", base):
        needs_e = base.endswith(("at", "bl", "iz")) or (
            len(base) == r1 and ends_with_short_syllable(base)
        )
        word = base + "e" if needs_e else re.sub(r"([bdfgmnprt])\1$", r"\1", base)
    word = re.sub("(?<=.[^aeiouy])[yY]$", "i", word)

    for step in (STEP_2, STEP_3, STEP_4):
        base, suffix = split_suffix(pairs(step))
        valid_endings = {"ogi": "l", "li": "cdeghkmnrt", "ion": "st"}.get(
            suffix, base[-1:]
        )
        if (
            suffix
            and len(base) >= (r2 if step == STEP_4 or suffix == "ative" else r1)
            and base[-1] in valid_endings
        ):
            word = base + pairs(step)[suffix]
    base, suffix = split_suffix(["e", "l"])
    if suffix == "e" and (
        len(base) >= r2 or (len(base) >= r1 and not ends_with_short_syllable(base))
    ):
        word = base
    elif suffix == "l" and len(base) >= r2 and base.endswith("l"):
        word = base
    return word.replace("Y", "y")


def reference_search(texts, phrases):
    """Scan every text for each phrase and return (phrase, key, hits, first position, rank) tuples."""
    stems_by_key = {
        key: [*map(plain_stem, re.findall(r"[^\W_]+", text.lower()))]
        for key, text in texts.items()
    }
    rows = []
    for phrase in phrases:
        query_stems = [
            None if word in STOP_WORDS else plain_stem(word)
            for word in re.findall(r"[^\W_]+", phrase.lower())
        ]
        matches = []
        for key, text_stems in stems_by_key.items():
            positions = range(len(text_stems) - len(query_stems) + 1)
            starts = [
                pos + 1
                for pos in positions
                if all(
                    stem in (None, text_stems[pos + offset])
                    for offset, stem in enumerate(query_stems)
                )
            ]
            matches += (
                [(-len(starts), starts[0], key)] if starts and any(query_stems) else []
            )
        rows += [
            (phrase, key, -neg_hits, start, rank)
            for rank, (neg_hits, start, key) in enumerate(sorted(matches), 1)
        ]
    return sorted(rows)


def test_known_stems(spark):
    expected = pairs(KNOWN_STEMS)
    assert (
        dict(zip(expected, evaluate(spark, english_stem, expected)))
        == expected
        == {word: plain_stem(word) for word in expected}
    )


def test_stemmer_matches_reference_on_random_words(spark):
    rng = random.Random(0)
    suffixes = [
        *pairs(STEP_2),
        *pairs(STEP_3),
        *pairs(STEP_4),
        *"s sses ies ied us eed eedly ed edly ing ingly y e l".split() * 4,
    ]
    prefixes = ["", "", "", "", "", "gener", "commu", "ars", "y"]
    fragments = [*"aeiouybltsnwé2", "ll", "tt", "at", "iz"]
    words = {
        "".join(
            [
                rng.choice(prefixes),
                *rng.choices(fragments, k=rng.randrange(6)),
                *rng.choices(suffixes, k=1 + n % 2),
            ]
        )
        for n in range(20_000)
    }
    assert dict(zip(words, evaluate(spark, english_stem, words))) == {
        word: plain_stem(word) for word in words
    }


@pytest.mark.parametrize("tables", ["sample", "awkward"])
def test_film_phrase_search_matches_full_scan(spark, awkward_dir, tables):
    data_dir = sample_dir("sf0.1") if tables == "sample" else awkward_dir
    films = pq.read_table(f"{data_dir}/films.parquet").to_pylist()
    texts = {
        film["film_id"]: f"{film['title']} {film['description'] or ''}"
        for film in films
    }
    expected = reference_search(texts, SAVED_PHRASES)
    assert (
        collect_sorted_rows(film_phrase_search(spark, data_dir).drop("title"))
        == expected
        and len(expected) > 20
    )


def test_empty_films_table_returns_no_hits(spark, empty_dir):
    assert film_phrase_search(spark, empty_dir).collect() == []


def test_index_reflects_inserts_updates_and_deletes(spark, warehouse):
    index = PhraseIndex(warehouse, "notes", "id", ["text"])
    phrases = [
        "night nights",
        "The ferries",
        "ferry of",
        "guarded, a SECRET",
        "the",
        "",
        "unheard",
    ]

    def make_texts_df(texts):
        return make_df(spark, texts.items(), "id int, text string")

    initial_texts = {
        1: "Night night NIGHTS ferry",
        2: "ferries guard our secrets",
        3: "night-night",
        4: "",
    }
    index.update(make_texts_df(initial_texts))
    upserts = {1: initial_texts[1], 2: "one ferry only", 5: "guarding no secret"}
    index.update(make_texts_df(upserts))
    assert warehouse.read("notes").count() == 10 + 6
    assert collect_sorted_rows(index.search(phrases)) == reference_search(
        initial_texts | upserts, phrases
    )

    final_texts = {key: initial_texts[key] for key in (1, 2)}
    index.update(make_texts_df(final_texts), is_whole_table=True)
    assert collect_sorted_rows(index.search(phrases)) == reference_search(
        final_texts, phrases
    )
    index.purge()
    assert warehouse.read("notes").count() == 8
    assert collect_sorted_rows(index.search(phrases)) == reference_search(
        final_texts, phrases
    )
