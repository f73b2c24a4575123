"""Licence scan: notice phrases, identifier tags and licence expressions in whole texts.

An Aho-Corasick automaton over the words of a text finds every notice phrase
and identifier tag in one pass.  The expression after a tag, such as
``(MIT OR GPL-2.0-only WITH Classpath-exception-2.0) AND BSD-3-Clause``, is put in
postfix order by a shunting-yard parser and evaluated.  The scan is a
projection: no shuffle, and only one text in memory besides its batch.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator

import ahocorasick
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from fleetlake.sources.tables import read_table

#: Phrases whose places are counted, with their labels.
BASE_PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

#: Further notice phrases; they add labels and take part in the score.
NOTICE_PHRASES = {
    "bsd license": "bsd",
    "mozilla public license": "mpl",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "eclipse public license": "epl",
    "creative commons attribution": "cc-by",
    "cc by 4 0": "cc-by",
    "cc by sa 4 0": "cc-by-sa",
    "cc by nc 4 0": "cc-by-nc",
    "all rights reserved": "reserved",
    "public domain": "public-domain",
}

#: How freely text under a licence family may be reused, from 0 to 1.
FREEDOM = {
    "public-domain": 1.0,
    "cc0": 1.0,
    "unlicense": 1.0,
    "mit": 1.0,
    "isc": 1.0,
    "bsd": 1.0,
    "apache": 1.0,
    "cc-by": 0.9,
    "mpl": 0.6,
    "epl": 0.6,
    "lgpl": 0.5,
    "cc-by-sa": 0.5,
    "gpl": 0.3,
    "agpl": 0.2,
    "cc-by-nc": 0.1,
    "reserved": 0.0,
}

_EXPRESSION = re.compile(r"SPDX-License-Identifier:[ \t]*([^\r\n]*)", re.IGNORECASE)
_TOKEN = re.compile(r"[()]|[A-Za-z0-9.+:-]+")
_TOKENS = re.compile(rf"(?:[ \t]*(?:{_TOKEN.pattern}))*")
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TAG = "spdx license identifier"

#: Keeps the bytes of words, ASCII letters in lower case; anything else is a space.
_WORD_BYTES = bytes(
    code if code >= 0x80 else ord(chr(code).lower()) if chr(code).isalnum() else 0x20 for code in range(256)
)

SCHEMA = (
    "doc_id long, n_words long, n_base long, first_word long, last_word long, "
    "base_labels string, labels string, score double, expressions array<string>"
)


def to_postfix(expression: str) -> list[str]:
    """A licence expression in postfix order, in lower case; ValueError if it is not well formed."""
    output: list[str] = []
    waiting: list[str] = []
    operand_next = True
    for token in _TOKEN.findall(expression.lower()):
        if token == "(":
            if not operand_next:
                raise ValueError("an operator is missing before a bracket")
            waiting.append(token)
        elif token == ")":
            if operand_next:
                raise ValueError("an operand is missing before a bracket")
            while waiting and waiting[-1] != "(":
                output.append(waiting.pop())
            if not waiting:
                raise ValueError("a bracket is closed that was not opened")
            waiting.pop()
        elif token in _PRECEDENCE:
            if operand_next:
                raise ValueError("an operand is missing")
            while waiting and _PRECEDENCE.get(waiting[-1], 0) >= _PRECEDENCE[token]:
                output.append(waiting.pop())
            waiting.append(token)
            operand_next = True
        else:
            if not operand_next:
                raise ValueError("an operator is missing")
            output.append(token)
            operand_next = False
    if operand_next or "(" in waiting:
        raise ValueError("the expression is not complete")
    return output + waiting[::-1]


def leading_expression(line: str) -> str:
    """The longest well-formed licence expression that a line starts with, or an empty text.

    Text may follow it, as in ``MIT */ int main`` or ``Apache-2.0 This file is``, and
    punctuation that ends a sentence is no part of it.  After an operator only known
    licences count, or exceptions after ``with``, so that ``MIT and other files`` is ``MIT``.
    """
    whole, depth, operator = 0, 0, ""
    operand_next = True
    for token in _TOKEN.finditer(_TOKENS.match(line)[0]):
        word = token[0].lower()
        name = word.rstrip(".:-")
        if word == "(" and operand_next:
            depth += 1
        elif word == ")" and not operand_next and depth:
            depth -= 1
        elif word in _PRECEDENCE and not operand_next:
            operand_next, operator = True, word
            continue
        elif operand_next and name and name not in _PRECEDENCE and (not operator or operator == "with" or name in FREEDOM or freedom_of(name) or "-" in name):
            operand_next = False
        else:
            break
        if not operand_next and not depth:
            whole = token.end() - (len(word) - len(name))
        if name != word:
            break
    return line[:whole].strip()


def freedom_of(identifier: str) -> float:
    """The freedom of the longest licence family that starts an identifier; 0 for unknown ones."""
    families = [f for f in FREEDOM if identifier == f or identifier.startswith((f + "-", f + "+"))]
    return FREEDOM[max(families, key=len)] if families else 0.0


def evaluate(postfix: list[str]) -> tuple[float, set[str]]:
    """Freedom and licence identifiers of an expression.

    ``or`` lets the user choose the freer side, ``and`` binds to the stricter one,
    and an exception after ``with`` frees its licence half-way.
    """
    stack: list[tuple[float, set[str]]] = []
    for token in postfix:
        if token not in _PRECEDENCE:
            stack.append((freedom_of(token), {token}))
            continue
        right, left = stack.pop(), stack.pop()
        if token == "with":
            stack.append(((1 + left[0]) / 2, left[1]))
        else:
            stack.append(((max if token == "or" else min)(left[0], right[0]), left[1] | right[1]))
    return stack[0]


def _automaton(base_phrases: dict[str, str]) -> ahocorasick.Automaton:
    automaton = ahocorasick.Automaton()
    phrases = {_TAG: None} | NOTICE_PHRASES | base_phrases
    for phrase, label in phrases.items():
        automaton.add_word(f" {phrase} ", (phrase.count(" ") + 1, label, phrase in base_phrases))
    automaton.make_automaton()
    return automaton


def scan_text(text: str | None, automaton: ahocorasick.Automaton) -> tuple:
    """The scan's columns after the id for one text."""
    words = (text or "").encode().translate(_WORD_BYTES).split()
    line = f" {b' '.join(words).decode('latin-1')} "
    places, base_labels, labels, scores, tagged = [], set(), set(), [], False
    counted, at = 0, 0
    for end, (n_words, label, is_base) in automaton.iter(line):
        counted += line.count(" ", at, end)
        at = end
        if label is None:
            tagged = True
            continue
        labels.add(label)
        scores.append(FREEDOM.get(label, 0.0))
        if is_base:
            base_labels.add(label)
            places.append(counted - n_words)
    expressions = []
    for expression in map(leading_expression, _EXPRESSION.findall(text) if tagged else ()):
        if not expression:
            continue
        freedom, identifiers = evaluate(to_postfix(expression))
        expressions.append(expression)
        scores.append(freedom)
        labels |= identifiers
    return (
        len(words),
        len(places),
        min(places, default=None),
        max(places, default=None),
        ",".join(sorted(base_labels)),
        ",".join(sorted(labels)),
        min(scores, default=0.0),
        expressions,
    )


def scan_licences(
    documents: DataFrame, id_column: str = "doc_id", text_column: str = "text", base_phrases: dict[str, str] | None = None
) -> DataFrame:
    """Scan whole texts for licence notices; one row per input row.

    ``n_base`` counts all places of the base phrases, ``first_word`` and
    ``last_word`` are the smallest and largest word (from 0) at which one starts,
    null without any.  ``score`` is the freedom of the strictest notice or
    expression, and 0 where nothing grants any.  A null or empty text has no
    words and no labels.  Of what follows an identifier tag the longest well-formed
    beginning counts.  Other columns of
    the input are not read.
    """
    phrases = BASE_PHRASES if base_phrases is None else base_phrases

    def scan(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        automaton = _automaton(phrases)
        for batch in batches:
            rows = [scan_text(text.as_py(), automaton) for text in batch.column(1)]
            columns = list(zip(*rows, strict=True)) if rows else [()] * 8
            kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64(), pa.list_(pa.string())]
            arrays = [batch.column(0), *(pa.array(c, k) for c, k in zip(columns, kinds, strict=True))]
            yield pa.RecordBatch.from_arrays(arrays, names=[x.split(" ")[0] for x in SCHEMA.split(", ")])

    return documents.selectExpr(f"cast(`{id_column}` as long) doc_id", f"`{text_column}` text").mapInArrow(scan, SCHEMA)


def licence_scan(spark: SparkSession, data: str) -> DataFrame:
    """Licence notices of every document, to keep text whose reuse is not allowed out of a corpus."""
    return scan_licences(read_table(spark, data, "documents"))
