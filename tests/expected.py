"""What single values should become, stated value by value for the tests."""

import re
import unicodedata
from datetime import datetime
from functools import reduce

from legajo import profile

EDGES = " .,-_/"
CASE = r"\d\d-\d\d-\d{6}-\d\d/\d\d"


def cleaner(*changes, edges=EDGES):
    """A function that folds a value, makes the changes in order and trims it; nothing left is None."""
    def clean(value):
        if value is None:
            return None
        text = reduce(lambda s, c: re.sub(c[0], c[1], s), [*changes, (r"\s+", " ")], fold(value.lower()))
        return text.strip().strip(edges) or None
    return clean


def fold(value):
    if value is None:
        return None
    return "".join(c for c in unicodedata.normalize("NFKD", value) if unicodedata.category(c) != "Mn")


clean_text = cleaner((r"[;:()]", " "), (r"[{}\[\]\"'`]", ""), (r"([.,-])\1+", r"\1"), (r"\s*,\s*", ", "),
                     (r"\s*\.\s*", ". "), (r"\s*-\s*", "-"))
match_key = cleaner()
clean_procedure = cleaner((r"[;:]", " "), ("/", " / "))
token_key = cleaner(edges="")


def without(clean, *nothing):
    return lambda value: None if clean(value) in nothing else clean(value)


offence_text = without(clean_text, "nan", "none", "n/a", "na", "#value!", "#valor!", "sin delito", "s/", "s", "/")
procedure_text = without(clean_procedure, "nan", "none", "n/a", "na", "sd", "s / d")


def attempt(text):
    if text is None:
        return False, None
    rest = re.sub(r"\btentativa\b", "", text.replace("en tentativa", ""))
    return bool(re.search(r"\btentativa\b", text)), " ".join(rest.split()).strip(EDGES)


def slug(label):
    if label is None:
        return None
    return "_".join(re.findall("[a-z0-9]+", re.sub(r"\([^)]*\)", " ", fold(label).lower()))) or None


def classify_id(ipp):
    text = (ipp or "").strip()
    if text.lower() in ("", "nan"):
        return "nulo"
    named = {"OE": "oficio_exhorto", "AM": "amparo", "QU": "querella", "HC": "habeas_corpus",
             "FC": "faltas_contravenciones", "AC": "apelacion_contravencional", "HD": "habeas_data", "DC": "dictamen_civil"}
    if text[2:3] == "-" and text[:2].upper() in named:
        return named[text[:2].upper()]
    if re.match(r"PP[-\s]", text):
        return "estandar" if re.fullmatch(rf"PP[-\s]+{CASE}", text) else "pp_malformada"
    return "estandar" if re.fullmatch(CASE, text) else "externa"


def canonical_id(ipp, stated=None):
    if stated and stated.strip():
        return stated.strip()
    kind = classify_id(ipp)
    return None if kind == "nulo" else re.search(CASE, ipp)[0] if kind == "estandar" else ipp.strip()


def parse_iso(value):
    try:
        return datetime.fromisoformat((value or "").strip())
    except ValueError:
        return None


def year_or_date(cell):
    year = re.fullmatch(r"(\d{4})(\.0)?", (cell or "").strip())
    if year and 2000 <= int(year[1]) <= 2100:
        return None, int(year[1]), None
    day = None if year else parse_iso(cell)
    return (day, day.year, day.month) if day else (None, None, None)


def split_cell(cell):
    return [p.strip() for p in re.split(r",|\s(?:/|-|[yY])(?=\s)", cell or "") if p.strip()]


def rewrite(text):
    """The profile's rules one after the other; examples in test_text fix what they should do."""
    if text is None:
        return None
    text = reduce(lambda s, rule: re.sub(rule[0], rule[1], s), profile.OFFENCE_REWRITE_RULES, text)
    return " ".join(text.split()).strip(EDGES) or None
