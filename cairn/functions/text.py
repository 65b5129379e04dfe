"""Text Column helpers: normalising, tokenising and extracting tags."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

#: Spark's default English stop-word list (the one ``StopWordsRemover`` loads), lower case.
ENGLISH_STOP_WORDS = (
    "i me my myself we our ours ourselves you your yours yourself yourselves he him his himself she her hers "
    "herself it its itself they them their theirs themselves what which who whom this that these those am is are "
    "was were be been being have has had having do does did doing a an the and but if or because as until while "
    "of at by for with about against between into through during before after above below to from up down in out "
    "on off over under again further then once here there when where why how all any both each few more most "
    "other some such no nor not only own same so than too very s t can will just don should now i'll you'll "
    "he'll she'll we'll they'll i'd you'd he'd she'd we'd they'd i'm you're he's she's it's we're they're i've "
    "we've you've they've isn't aren't wasn't weren't haven't hasn't hadn't don't doesn't didn't won't wouldn't "
    "shan't shouldn't mustn't can't couldn't cannot could here's how's let's ought that's there's what's when's "
    "where's who's why's would"
).split()

#: A word character: a Unicode letter or number, or an underscore.
WORD_CHAR = r"[\p{L}\p{N}_]"
#: A mention: '@' and the word characters after it.
MENTION = "@" + WORD_CHAR + "*"
#: A hashtag: '#' and a maximal run of letters, decimal digits or underscores (captured).
HASHTAG = r"#([\p{L}\p{Nd}_]+)"
#: A term: a maximal run of two or more word characters.
TERM = WORD_CHAR + "{2,}"
WHITESPACE = r"\s+"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def words(c: Column | str) -> Column:
    """Whitespace-separated tokens; leading and trailing whitespace give no empty token."""
    text = F.regexp_replace(_col(c), r"^\s+|\s+$", "")
    return F.filter(F.split(text, WHITESPACE), lambda t: t != "")


def strip_mentions(c: Column | str) -> Column:
    """Lower-case, then replace every mention with a space."""
    return F.regexp_replace(F.lower(_col(c)), MENTION, " ")


def clean_text(c: Column | str, stop_words: Sequence[str] = ENGLISH_STOP_WORDS, min_len: int = 4,
               lexicon: Mapping[str, str] | None = None) -> Column:
    """Lower-case, drop mentions, keep tokens of at least ``min_len`` characters that are not stop words,
    map tokens through ``lexicon`` (word -> lemma) and join them with single spaces.

    NULL stays NULL; a text without kept tokens gives ''.
    """
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
    tokens = F.split(strip_mentions(c), WHITESPACE)
    kept = F.filter(tokens, lambda t: (F.length(t) >= min_len) & ~F.array_contains(stops, t))
    if lexicon:
        lemmas = F.create_map(*[F.lit(x) for kv in sorted(lexicon.items()) for x in kv])
        kept = F.transform(kept, lambda t: F.coalesce(F.element_at(lemmas, t), t))
    return F.array_join(kept, " ")


def hashtags(c: Column | str) -> Column:
    """Every hashtag (without '#') in order of occurrence."""
    return F.regexp_extract_all(_col(c), F.lit(HASHTAG), 1)


def terms(c: Column | str, stop_words: Sequence[str] = ENGLISH_STOP_WORDS) -> Column:
    """Runs of two or more word characters, stop words removed, in order (repeats kept)."""
    stops = F.array(*[F.lit(w) for w in sorted(set(stop_words))])
    found = F.regexp_extract_all(_col(c), F.lit(TERM), 0)
    return F.filter(found, lambda t: ~F.array_contains(stops, t))


def drop_short_words(c: Column | str, min_len: int = 4) -> Column:
    """Split on whitespace, keep tokens of at least ``min_len`` characters, rejoin with spaces."""
    return F.array_join(F.filter(F.split(_col(c), WHITESPACE), lambda t: F.length(t) >= min_len), " ")


def remove_stopwords(tokens: Column | str, words: Sequence[str] = ENGLISH_STOP_WORDS) -> Column:
    """Drop stop words from a token array, keeping order and repeats."""
    stops = F.array(*[F.lit(w) for w in sorted(set(words))])
    return F.filter(_col(tokens), lambda t: ~F.array_contains(stops, t))


def concat_columns(*parts: Column | str, sep: str | None = None) -> Column:
    """Concatenate text (NULL in any part gives NULL), optionally with a separator."""
    cols = [_col(p) for p in parts]
    if sep is None:
        return F.concat(*cols)
    joined = cols[0]
    for c in cols[1:]:
        joined = F.concat(joined, F.lit(sep), c)
    return joined


def parse_json(c: Column | str, schema) -> Column:
    """Fields of a JSON object with a declared schema (NULL for text that is not such an object)."""
    return F.from_json(_col(c), schema)


def parse_name_value_list(c: Column | str) -> Column:
    """A ``[{"name": ..., "value": ...}]`` JSON list as a map of name to value."""
    entries = F.from_json(_col(c), "array<struct<name:string,value:string>>")
    return F.map_from_entries(F.filter(entries, lambda e: e["name"].isNotNull()))
