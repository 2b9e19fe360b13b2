"""Tokenizers, line parsing and record parsing against short Python models."""

import re

from hypothesis import given, settings
from hypothesis import strategies as st

from tallyworks.functions.events import parse_event_line
from tallyworks.functions.text import space_tokens, whitespace_run_tokens, whitespace_tokens, words
from tallyworks.operators import config_records as conf

# Characters the models and the engine treat the same: ASCII, accented and
# CJK letters, and every ASCII whitespace character.
ALPHABET = st.sampled_from(list("aZ09_ -,.|=;#\"'\t\n\x0b\x0c\r") + ["é", "数", " "])
LINES = st.lists(st.text(alphabet=ALPHABET, max_size=14), min_size=1, max_size=40)


def java_split(s, pattern):
    """String.split with limit 0: no match gives [s], trailing empty strings are dropped."""
    if s == "":
        return [""]
    parts = re.split(pattern, s)
    while parts and parts[-1] == "":
        parts.pop()
    return parts


def _collect(spark, lines, column):
    df = spark.createDataFrame([(i, v) for i, v in enumerate(lines)], "id long, value string")
    return [r.c for r in df.select("id", column.alias("c")).orderBy("id").collect()]


@settings(max_examples=25, deadline=None)
@given(LINES)
def test_split_tokenizers(spark, lines):
    assert _collect(spark, lines, space_tokens("value")) == [java_split(v, " ") for v in lines]
    ws = "[ \t\n\x0b\x0c\r]"
    assert _collect(spark, lines, whitespace_tokens("value")) == [java_split(v, ws) for v in lines]
    assert _collect(spark, lines, whitespace_run_tokens("value")) == [java_split(v, ws + "+") for v in lines]


@settings(max_examples=25, deadline=None)
@given(LINES)
def test_words(spark, lines):
    assert _collect(spark, lines, words("value")) == [re.findall("[a-z0-9_]+", v.lower()) for v in lines]


def _parse_model(line):
    fields = java_split(line, "[^A-Za-z0-9_]+")
    if len(fields) < 2 or not re.fullmatch("[0-9]+", fields[1]) or int(fields[1]) > 2**63 - 1:
        return None
    return fields[0], int(fields[1])


@settings(max_examples=25, deadline=None)
@given(st.lists(st.one_of(st.text(alphabet=ALPHABET, max_size=12),
                          st.builds(lambda c, n, s: f"{c}{s}{n}", st.text(alphabet="ab9_", max_size=4),
                                    st.integers(0, 2**64), st.sampled_from([",", " ", "|", ",-", ".", " ,"]))),
                min_size=1, max_size=40))
def test_event_line_parsing(spark, lines):
    got = [None if r is None or r["ts_ms"] is None else (r["code"], r["ts_ms"])
           for r in _collect(spark, lines, parse_event_line("value"))]
    assert got == [_parse_model(v) for v in lines]


def _trim(s):
    return re.sub(r"\A[\x00-\x20]+|[\x00-\x20]+\Z", "", s)


def _conf_model(conf_type, content):
    records = content.split(";") if conf_type == "-s" else content.split("\n")
    pairs, invalid = {}, []
    for pos, rec in enumerate(records):
        if rec == "" or rec.startswith("#"):
            continue
        t = _trim(rec)
        if len(t) < 2 or "=" not in t or t.startswith("="):
            invalid.append(pos)
            continue
        pieces = java_split(t, "=")
        key = _trim(pieces[0]).replace('"', "")
        value = _trim(pieces[1]).replace('"', "") if len(pieces) == 2 else ""
        if key == "":
            invalid.append(pos)
            continue
        pairs[key] = value
    return pairs, invalid


@settings(max_examples=20, deadline=None)
@given(st.lists(st.tuples(st.sampled_from(["-s", "file"]),
                          st.text(alphabet=st.sampled_from(list("ab =\";#\n\t ") + ["é"]), max_size=30)),
                min_size=1, max_size=20))
def test_config_records(spark, texts):
    df = spark.createDataFrame([(i, t, c) for i, (t, c) in enumerate(texts)],
                               "conf_id long, conf_type string, content string")
    pairs = {}
    for r in conf.key_values(df).collect():
        pairs.setdefault(r.conf_id, {})[r.key] = r.value
    bad = {}
    for r in conf.invalid_records(df).collect():
        bad.setdefault(r.conf_id, []).append(r.position)
    for i, (t, c) in enumerate(texts):
        want_pairs, want_bad = _conf_model(t, c)
        assert pairs.get(i, {}) == want_pairs, (t, c)
        assert sorted(bad.get(i, [])) == want_bad, (t, c)
