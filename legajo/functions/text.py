"""Column expressions for free-text cleanup.

All functions map a Column to a Column and compile to built-in Spark
expressions (translate, regexp_replace, lower), so they run inside
whole-stage code generation with no Python on the executors.

Java regular expressions only treat the no-break space and other Unicode
spaces as white space under the ``(?U)`` flag, which makes matching about
2.5 times slower. Each cleaner therefore uses it once, to collapse all
Unicode white space to single spaces; every later pattern sees only ASCII
spaces and runs without the flag. Java's ``\b`` already treats Unicode
letters and digits as word characters without the flag.

A cleaner reads its intermediate results several times. ``once`` keeps Spark
from copying the steps before them into each place, but what it wraps is
interpreted and not compiled. Text typed in the usual way is therefore told by
a test on the given column and never gets there.
"""

from __future__ import annotations

import re
import unicodedata
from collections.abc import Callable, Iterable, Sequence
from functools import reduce
from operator import or_

from pyspark.sql import Column
from pyspark.sql import functions as F

# Code point ranges whose compatibility decomposition is folded: Latin-1
# supplement, Latin extended A/B, IPA and spacing modifiers, Latin extended
# additional, and the typographic spaces.
_FOLD_RANGES: tuple[tuple[int, int], ...] = (
    (0x00A0, 0x02FF),
    (0x1E00, 0x1EFF),
    (0x2000, 0x200A),
    (0x202F, 0x202F),
    (0x205F, 0x205F),
    (0x3000, 0x3000),
)


def _fold_tables() -> tuple[str, str, list[tuple[str, str]]]:
    """Build the accent-fold tables from the Unicode database.

    Each character maps to its NFKD form without combining marks. One-to-one
    and deleted characters go to a ``translate`` table; the few that expand to
    several characters (ligatures such as ``Ĳ``) become plain replacements.
    """
    src, dst, dels, multi = [], [], [], []
    for lo, hi in _FOLD_RANGES:
        for cp in range(lo, hi + 1):
            ch = chr(cp)
            if unicodedata.category(ch) == "Cn":
                continue
            folded = "".join(
                c for c in unicodedata.normalize("NFKD", ch) if not unicodedata.combining(c)
            )
            if folded == ch:
                continue
            if len(folded) == 1:
                src.append(ch)
                dst.append(folded)
            elif not folded:
                dels.append(ch)
            else:
                multi.append((ch, folded))
    # translate deletes source characters that have no counterpart
    return "".join(src) + "".join(dels), "".join(dst), multi


_FOLD_FROM, _FOLD_TO, _FOLD_EXPAND = _fold_tables()

# every character with the Unicode property White_Space
WHITE_SPACE = "\t\n\v\f\r \u0085\u00a0\u1680" + "".join(map(chr, range(0x2000, 0x200B))) + "\u2028\u2029\u202f\u205f\u3000"
EDGE_CHARS = " .,-_/"

# Lower-case words and numbers with single spaces between them.
PLAIN_WORDS = r"^[0-9a-z]++(?: [0-9a-z]++)*+\z"

# Accented capital and small letters of Latin-1 that fold to one plain letter.
_ACCENTED = {ch: _FOLD_TO[at] for ch in map(chr, range(0x00C0, 0x0100))
             if 0 <= (at := _FOLD_FROM.find(ch.lower())) < len(_FOLD_TO) and _FOLD_TO[at].isalpha()}
_CAPITALS = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"

# The same in any case, with such accents.
USUAL_WORDS = PLAIN_WORDS.replace("a-z", "a-zA-Z" + "".join(_ACCENTED))


def once(c: Column, use: Callable[[Column], Column]) -> Column:
    """``use(c)``, computing ``c`` a single time per row however often ``use`` reads it."""
    return F.get(F.transform(F.array(c), use), F.lit(0))


def _unless_ascii(c: Column, use: Callable[[Column], Column]) -> Column:
    """``use(c)``, or ``c`` itself if it has as many bytes as characters."""
    return once(c, lambda s: F.when(F.octet_length(s) == F.char_length(s), s).otherwise(use(s)))


def fold_accents(c: Column) -> Column:
    """NFKD fold without combining marks; case and other characters stay."""
    def expand(s: Column) -> Column:
        for ch, rep in _FOLD_EXPAND:
            s = F.replace(s, F.lit(ch), F.lit(rep))
        return F.regexp_replace(s, r"\p{Mn}+", "")

    # accented letters are plain ones after the first step, so few texts need the long second one
    return _unless_ascii(c, lambda s: _unless_ascii(F.translate(s, _FOLD_FROM, _FOLD_TO), expand))


def unicode_trim(c: Column) -> Column:
    """Trim Unicode white space (tabs and no-break spaces too) at both ends.

    Trimming compares every character with each kind of white space, so text
    that starts and ends with a visible ASCII character is returned as it is.
    """
    return F.when(has_visible_edges(c), c).otherwise(F.btrim(c, F.lit(WHITE_SPACE)))


def has_visible_edges(c: Column) -> Column:
    """Whether text starts and ends with a visible ASCII character; false for empty text.

    Strings compare by their bytes, so the whole text stands for its first
    character, and its last byte is cut without counting characters.
    """
    last = F.substring(c.cast("binary"), -1, 1)
    return (c >= "!") & (c < "\x7f") & (last >= F.lit(b"!")) & (last <= F.lit(b"~"))


def collapse_ws(c: Column) -> Column:
    """Collapse runs of any Unicode white space to one space."""
    return F.regexp_replace(c, r"(?U)\s+", " ")


def collapse_spaces(c: Column) -> Column:
    """Collapse runs of ASCII white space, for text already collapsed once.

    A single space is no match, so most text is not written anew.
    """
    return F.regexp_replace(c, r" \s+|[\t-\r]\s*", " ")


def edge_strip(c: Column, chars: str = EDGE_CHARS) -> Column:
    """Strip the given characters from both ends."""
    return F.btrim(c, F.lit(chars))


def null_if_empty(c: Column) -> Column:
    return once(c, lambda s: F.when(s != "", s))


def _cleaned(c: Column, steps: Callable[[Column], Column]) -> Column:
    """Trim, lower-case and fold; then ``steps``, unless only plain words with single spaces are left.

    ``c`` is read several times, so a costly one should be a stored column.
    """
    def finish(s: Column) -> Column:
        return F.when(s.rlike(PLAIN_WORDS), s).otherwise(null_if_empty(steps(collapse_ws(s))))

    folded = F.translate(c, _CAPITALS + "".join(_ACCENTED), _CAPITALS.lower() + "".join(_ACCENTED.values()))
    return (F.when(c.rlike(PLAIN_WORDS), c).when(c.rlike(USUAL_WORDS), folded)
            .otherwise(once(fold_accents(F.lower(unicode_trim(c))), finish)))


def clean_text(c: Column) -> Column:
    """Full offence cleanup: punctuation spacing, brackets and quotes."""
    def steps(s: Column) -> Column:
        # the first four become spaces, the other brackets and quotes go
        s = F.translate(s, ";:(){}[]\"'`", "    ")
        s = F.regexp_replace(s, r"([.,-])\1+", "$1")
        s = F.regexp_replace(s, r"\s*,\s*", ", ")
        s = F.regexp_replace(s, r"\s*\.\s*", ". ")
        s = F.regexp_replace(s, r"\s*-\s*", "-")
        return edge_strip(collapse_spaces(s))

    return _cleaned(c, steps)


def match_key(c: Column) -> Column:
    """Conservative join key: inner punctuation and brackets stay."""
    return _cleaned(c, edge_strip)


def clean_procedure(c: Column) -> Column:
    """Procedure cleanup: keeps brackets, pads slashes."""
    def steps(s: Column) -> Column:
        s = F.replace(F.translate(s, ";:", "  "), F.lit("/"), F.lit(" / "))
        return edge_strip(collapse_spaces(s))

    return _cleaned(c, steps)


def token_key(c: Column) -> Column:
    """Ruling lookup key: all punctuation stays, edges included."""
    return _cleaned(c, lambda s: s)


def slugify(c: Column) -> Column:
    """Stable identifier of an indicator label, e.g. ``causas_finalizadas``."""
    s = F.lower(fold_accents(c))
    s = F.regexp_replace(s, r"\([^)]*\)", "")
    s = F.regexp_replace(s, r"[^a-z0-9]+", "_")
    return null_if_empty(F.regexp_replace(s, r"^_+|_+$", ""))


def fold_header(c: Column) -> Column:
    """Header folding: trim, lower, fold, degree sign to ``n``, one space."""
    s = F.translate(fold_accents(F.lower(unicode_trim(c))), "°º", "nn")
    return unicode_trim(collapse_ws(s))


def null_if_in(c: Column, values: Iterable[str]) -> Column:
    """Null when the value is one of the placeholders, else the value."""
    return once(c, lambda s: F.when(~s.isin(list(values)), s))


def apply_rewrite_rules(c: Column, rules: Sequence[tuple[str, str]]) -> Column:
    """Apply ordered regex rewrites, each seeing the previous result.

    The input is a stored column of cleaned text, whose white space is already
    single spaces. Replacements are padded with spaces, so white space is
    collapsed and the edges stripped only once, at the end; an empty result is null.
    """
    def chain(s: Column) -> Column:
        for pattern, replacement in rules:
            s = F.regexp_replace(s, pattern, replacement.replace("\\", "\\\\").replace("$", "\\$"))
        return s

    def tidy(s: Column) -> Column:
        return null_if_empty(edge_strip(collapse_spaces(s)))

    unchanged = F.when(c.rlike(PLAIN_WORDS), c).otherwise(tidy(c))
    # When no rule matches the input, none can fire later either (each rule
    # sees the unchanged text), so the chain runs only on values one matches.
    return F.when(c.rlike(_any_of([p for p, _ in rules])), tidy(chain(c))).otherwise(unchanged) if rules else unchanged


def _any_of(patterns: Sequence[str]) -> str:
    """One pattern that is found where any of ``patterns`` is.

    Those that start at a word boundary share its test, so they are tried once
    per word and not at every character, and only those with the word's first letter.
    """
    by_letter: dict[str, list[str]] = {}
    others = []
    for p in patterns:
        if re.match(r"\\b[a-z](?![?*+{])", p) and "|" not in p:
            by_letter.setdefault(p[2], []).append(p[3:])
        else:
            others.append(f"(?:{p})")
    words = "|".join(f"{letter}(?:{'|'.join(rest)})" for letter, rest in by_letter.items())
    return "|".join(([rf"\b(?:{words})"] if words else []) + others)


def contains_regex(c: Column, pattern: str, needs: Sequence[str] = ()) -> Column:
    """Regex search on cleaned text; false, never null, on null input.

    A pattern of plain words, or several with ``|`` between them, is searched as text.
    ``needs`` gives texts of which every match holds one; only where one is
    found, which costs far less, is the pattern tried.
    """
    if re.fullmatch(r"[0-9a-z ]+(\|[0-9a-z ]+)*", pattern):
        found = reduce(or_, [c.contains(words) for words in pattern.split("|")])
    else:
        found = c.rlike(pattern)
        if needs:
            found = reduce(or_, [c.contains(text) for text in needs]) & found
    return F.coalesce(found, F.lit(False))


def strip_attempt(c: Column) -> Column:
    """Remove ``en tentativa`` and then the word ``tentativa``; may leave ''."""
    usual = ~c.contains("tentativa") & c.rlike(PLAIN_WORDS)
    return F.when(usual, c).otherwise(edge_strip(collapse_spaces(F.regexp_replace(c, r"\b(?:en\s+)?tentativa\b", ""))))
