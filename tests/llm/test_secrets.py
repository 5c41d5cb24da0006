import random
import re
import string

from texts import ODD_TEXTS, table

from ratescope.llm.automaton import Automaton
from ratescope.llm.secrets import RULES, Scanner, find_secrets, mask_secrets

PLAIN = [
    ("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 6),
    ("access", re.compile("AKIA[A-Z0-9]+"), 0, 20),
    ("hex", re.compile("[0-9a-f]+"), 0, 24),
]
#: Parts of made-up credentials.
PARTS = ["token", "secret", "API_KEY", "apikey", "=", ":", " ", "'", '"', "abc", "AKIA", "ABCDEF0123456789", "0123456789abcdef", "é", "\n", "-", "A", "0", "ſecret", "TOKEN=token : "]


def plain(text: str) -> list[tuple[str, int, int]]:
    found = [(m.start(), i, k, m.end()) for i, (k, p, g, n) in enumerate(PLAIN) for m in p.finditer(text) if len(m[g]) >= n]
    return [(kind, start, end) for start, _, kind, end in sorted(found)]


def test_one_pass_finds_what_each_expression_finds():
    rng, scanner, found = random.Random(5), Scanner(RULES), 0
    for _ in range(20_000):
        text = "".join(rng.choices(PARTS, k=rng.randint(1, 9)))
        got = [s for s in scanner.find(text) if s[0] in ("assign", "access", "hex")]
        assert got == plain(text), text
        found += len(got)
    assert found > 1000


def test_automaton_is_minimal():
    assert len(Automaton(["ab|cb"]).table) == 3
    assert Automaton(["ab?c", "(?i:b)"]).starts(b"abcBac") == [(0, 1), (1, 2), (3, 2), (4, 1)]


def made_up_key(kind: str = "RSA ", end: bool = True, lines: int = 25) -> str:
    """Looks like a private key, but is random."""
    rng = random.Random(lines)
    runs = ["".join(rng.choices(string.ascii_letters + string.digits + "+/", k=64)) for _ in range(lines)]
    last = [f"-----END {kind}PRIVATE KEY-----"] if end else []
    return "\n".join([f"-----BEGIN {kind}PRIVATE KEY-----", *runs, "x9Qz+Yw2LA==", *last])


def test_private_keys_are_found_whole():
    scanner = Scanner(RULES)
    whole, cut = made_up_key(), made_up_key("", end=False)
    headers = whole.replace("KEY-----\n", "KEY-----\nProc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,00FF\n\n", 1)
    keys = [whole, cut, headers, headers.rsplit("\n", 1)[0], made_up_key("EC ", lines=1)]
    for key in keys:
        for shown in (key, key.replace("\n", "\r\n"), key.replace("\n", "\\n"), key.replace("\n", "\n    "), key.replace("\n", '\\n" +\n  "'), key.replace("\n", " ")):
            text = f"é This is it: {shown}\n\nThen restart the server."
            found = [(s, e) for kind, s, e in scanner.find(text) if kind == "private_key"]
            assert found == [(14, 14 + len(shown))], shown
    begin = keys[0].split("\n")[0]
    for text in (f"{begin} is the first line.", f"{begin}\n\nNote: keep it safe.\nAlways.", f"{begin}\nThen comes the key."):
        assert scanner.find(text) == [("private_key", 0, len(begin))]
    two = scanner.find(f"{cut}\nand {whole}, {whole}")
    assert [two[i][1:] for i in range(len(two)) if two[i][0] == "private_key"] == [
        (0, len(cut)),
        (len(cut) + 5, len(cut) + 5 + len(whole)),
        (len(cut) + 7 + len(whole), len(cut) + 7 + 2 * len(whole)),
    ]


def test_text_between_the_lines_of_a_key_stays():
    """A text that explains both lines of a made-up key holds no key."""
    begin, end = "-----BEGIN RSA PRIVATE KEY-----", "-----END RSA PRIVATE KEY-----"
    prose = " is how a key begins. Many lines of letters follow, which nobody should read.\n\nThe last line is " * 9
    scanner = Scanner(RULES)
    assert scanner.find(f"{begin}{prose}{end}") == [("private_key", 0, len(begin))]
    assert scanner.find(f"{begin}\n{end}") == [("private_key", 0, len(begin) + 1 + len(end))]


def test_places_in_texts_beyond_ascii():
    text = "é東 token=abcdef123 🙂 " * 3000  # made up
    found = Scanner(RULES).find(text)
    assert len(found) == 3000 and all(text[s:e] == "token=abcdef123" for _, s, e in found)


def test_no_part_of_a_private_key_is_left(spark):
    texts = [f"secret = {made_up_key(end=end, lines=n)}\n\nThat was it." for end in (True, False) for n in (1, 3, 50)]
    out = [r.text for r in mask_secrets(table(spark, texts)).where("doc_id is not null").collect()]
    assert len(out) == 7 and set(out) == {"[secret]\n\nThat was it."}


def test_secrets_are_listed_and_masked(spark):
    key = "-----BEGIN RSA PRIVATE KEY-----"  # made up, as all credentials here
    texts = [*ODD_TEXTS, f"é password = 'hunter2hunter2', then {key}", f"token: gh{'p_' + 'aZ' * 18}"]
    df = table(spark, texts)
    rows = {r.doc_id: [tuple(s) for s in r.secrets] for r in find_secrets(df).collect()}
    assert rows[9] == [("assign", 2, 28), ("private_key", 36, 36 + len(key))]
    assert rows[10] == [("assign", 0, 47), ("repository", 7, 47)]
    assert all(not rows[i] for i in range(9)) and rows[None] == []
    masked = mask_secrets(df)
    assert masked.columns == df.columns and masked.count() == df.count()
    out = {r.doc_id: r.text for r in masked.collect()}
    assert out[9] == "é [secret]', then [secret]" and out[10] == "[secret]" and [out[i] for i in range(9)] == texts[:9]
    assert find_secrets(df.limit(0)).count() == 0
