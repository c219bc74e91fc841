"""URL filter: host and path rules first, then a weighted vocabulary.

One Aho-Corasick automaton finds all terms of the vocabulary in a single pass
over the whole address, its query included, with percent signs decoded. A term counts only between characters that aren't letters
or digits, and only once. A strict term rejects the URL by itself; soft ones do
so together.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from functools import lru_cache
from importlib import resources
from typing import NamedTuple
from urllib.parse import unquote

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .arrow import with_columns

# A URL is rejected when the weights of its distinct terms reach this sum.
LIMIT = 2

def read_vocabulary(text: str | None = None, categories: Sequence[str] | None = None) -> dict[str, int]:
    """Terms with their weights, of all or some categories. Each line of ``text``
    (by default, the file of this package) has a category, ``strict`` or ``soft``,
    and terms."""
    found: dict[str, int] = {}
    lines = (text or resources.files(__package__).joinpath("url_terms.txt").read_text("utf-8")).splitlines()
    for category, kind, *terms in (line.split() for line in lines if line.strip() and not line.startswith("#")):
        if categories is None or category in categories:
            for term in terms:
                found[term] = max(found.get(term, 0), LIMIT if kind == "strict" else 1)
    return found


VOCABULARY = read_vocabulary()
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


class Rule(NamedTuple):
    """Holds for ``host`` and its subdomains, where the path starts with ``path``."""

    verdict: str
    host: str
    path: str = "/"


RULES = (Rule("allow", "com"), Rule("block", "example.com", "/en/"), Rule("allow", "www.example.com", "/en/"),
         Rule("block", "net", "/es/"), Rule("block", "net", "/fr/"))


def deciding_rule(host: str, path: str, rules: Mapping[str, Sequence[Rule]]) -> Rule | None:
    """The longest rule that fits, of equal ones that with the longest host.

    ``rules`` maps a host to its rules.
    """
    labels = host.split(".")
    fitting = [r for i in range(len(labels)) for r in rules.get(".".join(labels[i:]), ()) if path.startswith(r.path)]
    return max(fitting, key=lambda r: (len(r.host) + len(r.path), len(r.host)), default=None)


@lru_cache(maxsize=4)
def _automaton(vocabulary: tuple[tuple[str, int], ...]) -> ahocorasick.Automaton:
    found = ahocorasick.Automaton()
    for term, weight in vocabulary:
        found.add_word(term, (term, weight))
    found.make_automaton()
    return found


def terms_in(text: str, vocabulary: Mapping[str, int]) -> dict[str, int]:
    """Distinct terms that stand in ``text`` as whole words, with their weights."""
    automaton = _automaton(tuple(sorted(vocabulary.items())))
    if not len(automaton):
        return {}
    framed = f" {text} "
    return {term: weight for end, (term, weight) in automaton.iter(framed)
            if not framed[end + 1].isalnum() and not framed[end - len(term)].isalnum()}


def judged(pages: DataFrame, *, url: str = "url", rules: Sequence[Rule] = RULES,
           vocabulary: Mapping[str, int] = VOCABULARY) -> DataFrame:
    """``pages`` with ``host``, ``path``, ``rule``, ``terms`` and ``verdict``.

    The longest fitting rule decides; without one, the vocabulary does. A null
    URL, or one without ``://``, has an empty host and path and is allowed.
    """
    parts = r"(?s)^.*?://([^/?#]*)([^?#]*)"
    address = F.coalesce(F.col(url), F.lit(""))
    host = F.translate(F.regexp_extract(address, parts, 1), _UPPER, _LOWER)
    split = pages.select(F.struct("*").alias("row"), F.struct(
        host.alias("host"), F.regexp_extract(address, parts, 2).alias("path"),
        F.regexp_extract(address, r"(?s)^.*?://(.*)$", 1).alias("whole")).alias("address"))
    by_host: dict[str, list[Rule]] = {}
    for rule in rules:
        by_host.setdefault(rule.host, []).append(rule)

    def compute(column: pa.Array) -> list[pa.Array]:
        rows = []
        for part in column.to_pylist():
            rule = deciding_rule(part["host"], part["path"], by_host)
            terms = terms_in(unquote(part["whole"]).lower(), vocabulary)
            rows.append((f"{rule.host}{rule.path}" if rule else None, sorted(terms), rule.verdict if rule else (
                "block" if sum(terms.values()) >= LIMIT else "allow")))
        return [pa.array([r[i] for r in rows], kind)
                for i, kind in enumerate((pa.string(), pa.list_(pa.string()), pa.string()))]

    names = ["host", "path", "rule", "terms", "verdict"]
    found = with_columns(split, "address", "rule string, terms array<string>, verdict string", compute)
    return found.select(*[F.col(f"row.`{c}`") for c in pages.columns if c.lower() not in names], "address.host", "address.path",
                        *names[2:])


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the URL of every page, with what decided it."""
    return judged(spark.read.parquet(f"{folder}/pages.parquet").select("page_id", "url")).drop("url")
