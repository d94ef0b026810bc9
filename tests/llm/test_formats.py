"""Archives, tool calls and tokens. All inputs are made up for the tests."""

from __future__ import annotations

import gzip
import json
import random

from gridlens.llm import archives, queries, tokens, tool_calls
from gridlens.session import new_run_dir

V1 = b"1 0 test\nURL IP-address Archive-date Content-type Archive-length\n\n"
V2 = b"2 0 test\nURL IP-address Archive-date Content-type Result-code Checksum Location Offset Filename Archive-length\n\n"
MESSAGES = "conv_id long, turn long, role string, call_id string, name string, arguments string, content string"


def _arc(layout, records):
    parts = [b"filedesc://t.arc 0.0.0.0 20010101000000 text/plain %d\n" % len(layout), layout]
    for uri, date, block in records:
        more = b"" if layout == V1 else b"200 - - 0 t.arc "
        parts += [b"%s 192.0.2.1 %s text/html %s%d\n" % (uri, date, more, len(block)), block, b"\n"]
    return b"".join(parts)


def test_arc_becomes_warc(spark):
    body = b"<p>\r\n\r\nWARC/1.1\r\n\xff\x00</p>"
    http = b"HTTP/1.1 200 OK\r\nA: b\r\n\r\n"
    old = _arc(V1, [(b"http://a/", b"20020101000000", http + body), (b"dns:a", b"20020101000000", b"192.0.2.1")])
    new = gzip.compress(_arc(V2, [(b"http://b/", b"20030101000000", http + body), (b"http://c/", b"2004", http)]))
    cut = _arc(V1, [(b"http://d/", b"20020101000000", body)])[:-9]
    files = spark.createDataFrame([("1", old), ("2", new), ("3", cut), ("4", b"")], "path string, content binary")
    folder = new_run_dir(spark, "t-warc")
    archives.convert_arc(files, folder)
    rows = {r["uri"]: r for r in archives.read_warc(spark, folder).collect()}
    assert {u: r["record_type"] for u, r in rows.items()} == {
        "http://a/": "response", "dns:a": "resource", "http://b/": "revisit", "http://c/": "response",
    }
    assert bytes(rows["http://a/"]["block"]) == http + body
    assert rows["http://b/"]["refers_to"] == rows["http://a/"]["record_id"]
    assert rows["http://b/"]["payload_bytes"] == len(body) and rows["http://c/"]["payload_bytes"] == 0
    assert rows["http://c/"]["date"] == "2004-01-01T00:00:00Z"
    assert [r["fault"] for r in archives.read_arc(cut)][-1].startswith("unreadable")


def test_captures_after_damage_are_kept(spark):
    block = b"HTTP/1.1 200 OK\r\n\r\n<p>\n\nline of text\n</p>"
    records = [(b"http://%d/" % i, b"20020101000000", block + b"%d" % i) for i in range(5)]
    sound = _arc(V1, records)
    head = b"text/html %d\n" % (len(block) + 1)
    second = sound.index(b"http://1/")
    damaged = {}
    for name, line in (("long", b"text/html 99999\n"), ("over", b"text/html 150\n"), ("short", b"text/html 30\n"), ("none", b"text/html x\n")):
        damaged[name] = sound[:second] + sound[second:].replace(head, line, 1)
    members = [gzip.compress(_arc(V1, []))] + [gzip.compress(_arc(V1, [r]).split(V1, 1)[1]) for r in records]
    members[2] = members[2][:20] + b"\xff" * 9 + members[2][29:]
    damaged["member"] = b"".join(members)
    damaged["cut"] = damaged["member"][:-40]
    files = spark.createDataFrame(list(damaged.items()), "path string, content binary")
    folder = new_run_dir(spark, "t-damaged")
    faults = archives.convert_arc(files, folder).collect()
    assert {r["archive"] for r in faults} == set(damaged)
    for name, content in damaged.items():
        uris = [r["uri"] for r in archives.read_arc(content) if not r["fault"]]
        assert uris == [f"http://{i}/" for i in (0, 2, 3, 4)][: 3 if name == "cut" else 4], name
    rows = archives.read_warc(spark, folder).collect()
    assert len(rows) == 5 * 4 + 3 and len({r["record_id"] for r in rows}) == len(rows)


def test_damaged_payloads_and_records_are_told():
    def record(uri, payload, stated=None):
        named = archives.digest(stated or payload)
        head = f"WARC/1.1\r\nWARC-Type: resource\r\nWARC-Target-URI: {uri}\r\nWARC-Payload-Digest: sha1:{named}"
        return f"{head}\r\nContent-Length: {len(payload)}\r\n\r\n".encode() + payload + b"\r\n\r\n"

    parts = [record("a:1", b"one"), record("a:2", b"two", b"old"), record("a:3", b"three"), record("a:4", b"")]
    parts[2] = parts[2].replace(b"Length: 5", b"Length: 50")
    rows = list(archives.read_warc_file(b"".join(parts)))
    assert [(r.get("uri"), (r["fault"] or "")[:7]) for r in rows] == [("a:1", ""), ("a:2", "payload"), (None, "unreada"), ("a:4", "")]
    assert rows[1]["payload_digest"] == archives.digest(b"two")


def test_tool_calls(spark):
    schemas = {"find": {"query": ("string", True)}, "sum": {"of": ("object", True), "n": ("integer", False)}}
    rows = [
        (1, 0, "assistant", "late", "sum", '{ "of":{"$ref":"early"}, "n":1.5}', None),
        (1, 1, "assistant", "early", "find", '{"query":"é"}', None),
        (1, 2, "tool", "early", None, None, 'a "b"'),
        (1, 3, "assistant", "x", "sum", '{"of":{"$ref":"y"}}', None),
        (1, 4, "assistant", "y", "sum", '{"of":{"$ref":"x"}}', None),
        (2, 0, "assistant", "early", "find", '{"query":1} tail', None),
        (2, 1, "tool", "gone", None, None, None),
        (2, 2, "assistant", "z", "none", '{"a":{"$ref":"nothing"}}', None),
        (None, 0, "assistant", "z", "none", "{}", None),
    ]
    found = tool_calls.link_tool_calls(spark.createDataFrame(rows, MESSAGES), schemas).collect()
    got = {(r["conv_id"], r["call_id"]): r for r in found}
    assert {k: (r["depth"], r["status"]) for k, r in got.items()} == {
        (1, "early"): (0, "linked"), (1, "late"): (1, "unanswered"), (1, "x"): (None, "circular"),
        (1, "y"): (None, "circular"), (2, "early"): (0, "unanswered"), (2, "gone"): (None, "orphan"),
        (2, "z"): (0, "missing"),
    }
    assert got[1, "late"]["faults"] == ["n is not of type integer"]
    assert got[2, "early"]["faults"] == ["arguments are not JSON"] and got[2, "z"]["faults"] == ["unknown tool"]
    want = {"arguments": {"query": "é"}, "id": "early", "name": "find", "result": 'a "b"'}
    assert got[1, "early"]["json"] == json.dumps(want, separators=(",", ":"), ensure_ascii=False)


def test_tokens_of_chunks_equal_those_of_the_whole(spark):
    vocabulary = queries.read_vocabulary()
    whole = tokens._encoding(vocabulary, tokens.PATTERN)
    rng = random.Random(7)
    parts = ["a", "bc", " ", "  ", "\n", "\n\n", "'s", "é", "12", "!?", "　", "\t", "<|endoftext|>"]
    texts = ["".join(rng.choices(parts, k=rng.randint(0, 150))) for _ in range(200)] + [None, "", "x" * 500]
    docs = spark.createDataFrame([(i, t, "clash") for i, t in enumerate(texts)], "doc_id long, text string, id string")
    coded = tokens.decode(tokens.encode(docs, vocabulary, chunk=20, overlap=12), vocabulary)
    rows = {r["doc_id"]: r for r in coded.collect()}
    for i, text in enumerate(texts):
        assert rows[i]["token_ids"] == whole.encode_ordinary(text or "")
        assert bytes(rows[i]["decoded"]) == (text or "").encode()
    both = tokens.encode_and_decode(docs, vocabulary, chunk=20, overlap=12)
    assert both.schema == coded.schema and {r["doc_id"]: r for r in both.collect()} == rows


def test_endless_blanks_and_words_are_encoded():
    vocabulary = queries.read_vocabulary()
    whole = tokens._encoding(vocabulary, tokens.PATTERN)
    for text in (" " * 1_500_000 + "a", "x" * 300_000 + " y", "don't " + " \n\t" * 60_000 + " 9"):
        cuts = tokens.stitches(text)
        ids = [i for a, b in zip(cuts, cuts[1:]) for i in tokens._part_ids(vocabulary, tokens.PATTERN, text[a:b])]
        assert whole.decode_bytes(ids) == text.encode()
        assert len(text) > 1_000_000 or ids == whole.encode_ordinary(text)
