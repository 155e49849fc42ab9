import hashlib
import re
from collections import Counter

from corpora import documents, odd_rows, prose

from blotter.llm import quality_rules, secret_scan

ASSIGN = re.compile(r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.A)
KINDS = ["assign", "access", "hex"]

# Credentials below are made up for the test.
SECRETS = [
    (20, 'x Password: "hunter2hunter2" y api_key=abc'), (21, "token=token: abcdef secret=abcdef"), (22, "é AKIA" + "A1" * 8 + " " + "AKIA123"),
    (23, "ab" * 12 + " " + "ab" * 11 + "g"), (24, "apikey='AKIA" + "B2" * 9 + "'"), (25, "TOKEN==abcde passwd = x secret:  zzzzzz"),
]


def base_spans(text):
    found = [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[1]) >= 6]
    found += [(m.start(), 1, m.end()) for m in re.finditer("AKIA[A-Z0-9]+", text) if len(m[0]) >= 20]
    found += [(m.start(), 2, m.end()) for m in re.finditer("[0-9a-f]+", text) if len(m[0]) >= 24]
    return [f"{KINDS[k]}:{a}:{b}" for a, k, b in sorted(found)]


def test_base_spans_match_plain_regular_expressions(spark):
    rows = odd_rows() + SECRETS
    texts = {(i, t) for i, t in rows}
    found = secret_scan.secret_report(documents(spark, rows)).collect()
    assert len(found) == len(rows)
    by_id = {i: base_spans(t or "") for i, t in texts if i is not None}
    for r in found:
        if r.doc_id is not None:
            want = by_id[r.doc_id]
            assert r.base_sha256 == hashlib.sha256(",".join(want).encode()).hexdigest()
            assert (r.n_assign, r.n_access, r.n_hex) == tuple(sum(s.startswith(k) for s in want) for k in KINDS)


def test_texts_full_of_matches(spark):
    # Made-up hashes and passwords; the time must not grow with the square of their number.
    rows = [(n, " ".join(f"{i:024x} token=é{i}" if i % 3 else f"secret={i:06}" for i in range(n))) for n in (1, 2, 5, 17, 100_000)]
    for r in secret_scan.secret_report(documents(spark, rows)).collect():
        assert r.spans == ",".join(base_spans(dict(rows)[r.doc_id]))


def test_format_rules_add_spans(spark):
    text = "see ghp_" + "Z1" * 18 + " and -----BEGIN RSA PRIVATE KEY-----"  # made up
    row = secret_scan.secret_report(documents(spark, [(1, text)])).first()
    assert row.spans == "hosting:4:44,private:49:80" and row.n_assign == row.n_access == row.n_hex == 0


def test_trigram_queries():
    rules = {r.kind: secret_scan.mandatory_strings(r.pattern) for r in secret_scan.BASE_RULES}
    assert rules["access"] == [{"akia"}] and rules["hex"] == []
    assert rules["assign"] == [{"password", "passwd", "secret", "token", "api_key", "apikey"}]


def statistics(text):
    words = re.findall("[^\x20\x09-\x0D]+", text)
    lines = [x for x in text.split("\n") if re.search("[^\x20\x09-\x0D]", x)]
    windows = [tuple(words[i:i + 8]) for i in range(len(words) - 7)]
    seen = Counter(windows)
    covered = {i + k for i, w in enumerate(windows) if seen[w] > 1 for k in range(8)}
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)


def test_statistics_match_brute_force(spark):
    rows = [r for r in odd_rows() if r[0] is not None] + [
        (30, "a b c d e f g h\na b c d e f g h\n\n \nx"), (31, "z " * 40), (32, "# $ <b> | x"), (33, prose(1, 20) + " " + prose(1, 20))]
    want = sorted((i, *statistics(t or "")) for i, t in rows)
    assert sorted(tuple(r)[:6] for r in quality_rules.judge(documents(spark, rows)).collect()) == want


def test_junk_is_rejected_and_prose_kept(spark):
    rows = [(i, prose(i, 120)) for i in range(60)]
    rows += [(100 + i, " ".join(w + "%%%" for w in prose(i, 120).split())) for i in range(5)]
    rows += [(200 + i, prose(i, 10)) for i in range(5)]
    kept = {r.doc_id: r.kept for r in quality_rules.judge(documents(spark, rows)).collect()}
    assert all(kept[i] for i in range(60)) and not any(v for i, v in kept.items() if i >= 100)


def test_rules_that_rarely_vote_have_a_say():
    good, symbols, shouted = (1, 0, 1, 0, 0, 0, 0), (1, -1, -1, 0, 0, 0, 0), (1, 0, 1, 0, -1, -1, -1)
    lines, all_four = (1, 0, 1, -1, 0, 0, 0), (1, 0, 1, -1, -1, -1, -1)
    counts = {good: 8200, symbols: 680, shouted: 280, all_four: 60, lines: 2}
    prior, weights = quality_rules.estimate(counts)
    assert all(added[-1] < -1 for added in weights[1:])
    odds = {v: quality_rules.log_odds(v, prior, weights) for v in counts}
    assert odds[good] > 0 and all(odds[v] < 0 for v in counts if v != good)


def test_empty_tables(spark):
    none = documents(spark, [])
    assert secret_scan.secret_report(none).count() == 0
    assert quality_rules.judge(none).count() == 0
