"""Secrets in documents: known credential shapes, and literals assigned to sensitive names.

Two kinds of findings are merged:

- Patterns: assignments to password-like names, access key ids and long hexadecimal runs.
- Assignment-aware lexing: source code and configuration syntax is cut into pairs of a name
  and a literal (`name = "x"`, `"name": "x"`, `name: x`, `name => 'x'`). A bare name on the
  right takes the literal that it was given earlier in the text, so a secret is found where
  it is written even if it reaches the sensitive name through other names. The parts of the
  final name are scored, and a literal counts from LEAST_SCORE on, if it looks like a value.
  From HIGH_SCORE on, a quoted literal may also be a short word or a phrase with spaces. The
  name may have a type (`name: str = "x"`) or be a quoted subscript (`x["name"] = "y"`).

Spans are in code points with an exclusive end. Defined results: a null text is empty and
has no findings; repeated rows get equal findings; texts are read whole.
"""

import re
from hashlib import sha256

import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

#: Patterns by kind, in the order in which equal starts are listed.
PATTERNS = {
    "assign": re.compile(r"""(?ai:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""),
    "access": re.compile(r"AKIA[A-Z0-9]+"),
    "hex": re.compile(r"[0-9a-f]{24,}"),
}
LEAST_VALUE = 6
LEAST_ACCESS = 20
KINDS = [*PATTERNS, "literal"]

#: Parts of names, with how strongly each tells of a secret.
NAME_SCORES = {
    "password": 3, "passwd": 3, "passphrase": 3, "pwd": 3, "secret": 3, "token": 3, "apikey": 3,
    "credential": 3, "credentials": 3, "private": 2, "api": 1, "access": 1, "auth": 2, "key": 1,
    "signing": 2, "encryption": 2, "client": 1, "bearer": 3, "connection": 1,
    "public": -3, "id": -1, "name": -2, "url": -2, "path": -2, "file": -2, "length": -3, "type": -3,
}
LEAST_SCORE = 2
HIGH_SCORE = 3

#: A type between a name and its value: `name: str | None = "x"`, `name: &'static str = "x"`.
_TYPE = r"""(?:&?(?:'\w{1,50}[ \t]+)?[A-Za-z_][\w.]{0,99}(?:\[[^\]\n]{0,99}\]|<[^>\n]{0,99}>)?\??(?:[ \t]*\|[ \t]*[\w.]{1,99}){0,9}(?:[ \t]+=(?![=>~])|=(?=[ \t]*["'])))"""
_SIGN = re.compile(
    rf"""(?::=|=>|:[ \t]*{_TYPE}|[:=])[ \t]*"""
    r"""(?:(?:[bBrRuUfF]{1,2}(?=["']))?(["'])((?:(?!\1)[^\\\n]|\\.)*)\1|([^\s"',;(){}\[\]<>]+))"""
)
_NAME_END = re.compile(r"[A-Za-z_$][\w$.-]*\Z", re.ASCII)
_NAME_PART = re.compile(r"[A-Z]+(?![a-z])|[A-Z]?[a-z]+")
_BARE_NAME = re.compile(r"[A-Za-z_$][\w$.]*", re.ASCII)
_LONGEST_NAME = 200
_LITERAL = re.compile(r"(?=[^\s]*[0-9])[^\s]{8,}|[^\s]{16,}")
_PHRASE = re.compile(rf"\s*(?:\S\s*){{{LEAST_VALUE},}}")


def name_score(name: str) -> int:
    """How sensitive a name is, by its words: `dbPassword`, `api_key` and `auth-token` are."""
    return sum(NAME_SCORES.get(part.lower(), 0) for part in set(_NAME_PART.findall(name)))


def _name_end(text: str, start: int, sign: int) -> int:
    """Where the name before a sign ends: before blanks and the quote, or quote and bracket, that close it."""

    def before_blanks(end: int) -> int:
        while end > start and text[end - 1] in " \t":
            end -= 1
        return end

    end = before_blanks(sign)
    quote = before_blanks(end - 1) if end > start and text[end - 1] == "]" else end
    return quote - 1 if quote > start and text[quote - 1] in "\"'" else end


def assignments(text: str) -> list[tuple[str, str, int, int, bool]]:
    """(name, value, start and end of the value, quoted) of each assignment, in order."""
    out, done = [], 0
    for m in _SIGN.finditer(text):
        end = _name_end(text, done, m.start())
        done = m.end()
        name = _NAME_END.search(text, max(0, end - _LONGEST_NAME), end)
        if name:
            part = 2 if m[1] else 3
            out.append((name[0], m[part], m.start(part), m.end(part), bool(m[1])))
    return out


def sensitive_literals(text: str) -> list[tuple[int, int]]:
    """Spans of the literals that reach a sensitive name, directly or through other names."""
    known, found = {}, set()
    for name, value, start, end, quoted in assignments(text):
        if not quoted and _BARE_NAME.fullmatch(value) and value in known:
            value, start, end, quoted = known[value]
        known[name] = value, start, end, quoted
        score = name_score(name)
        if score >= LEAST_SCORE and _LITERAL.fullmatch(value) or score >= HIGH_SCORE and quoted and _PHRASE.match(value):
            found.add((start, end))
    return sorted(found)


def pattern_spans(text: str) -> list[tuple[int, int, int]]:
    """(start, kind, end) of the pattern findings, in order; kind counts along KINDS."""
    found = [(m.start(), 0, m.end()) for m in PATTERNS["assign"].finditer(text) if m.end(1) - m.start(1) >= LEAST_VALUE]
    found += [(m.start(), 1, m.end()) for m in PATTERNS["access"].finditer(text) if m.end() - m.start() >= LEAST_ACCESS]
    found += [(m.start(), 2, m.end()) for m in PATTERNS["hex"].finditer(text)]
    return sorted(found)


def written(spans: list[tuple[int, int, int]]) -> str:
    return ",".join(f"{KINDS[kind]}:{start}:{end}" for start, kind, end in spans)


def scan(text: str | None) -> dict:
    """Counts by pattern, the digest of the pattern spans, and all spans."""
    text = text or ""
    base = pattern_spans(text)
    inside = [(start, 3, end) for start, end in sensitive_literals(text)]
    kinds = [kind for _, kind, _ in base]
    return {
        "n_assign": kinds.count(0),
        "n_access": kinds.count(1),
        "n_hex": kinds.count(2),
        "base_sha256": sha256(written(base).encode()).hexdigest(),
        "spans": written(sorted(base + inside)),
    }


RESULT = "n_assign long, n_access long, n_hex long, base_sha256 string, spans string"
_ARROW = pa.struct([("n_assign", pa.int64()), ("n_access", pa.int64()), ("n_hex", pa.int64()), ("base_sha256", pa.string()), ("spans", pa.string())])


def mask(text: str | None, cover: str = "[SECRET]") -> str | None:
    """The text with each finding replaced; findings that overlap are replaced as one."""
    if not text:
        return text
    out, done = [], 0
    for start, end in sorted([(start, end) for start, _, end in pattern_spans(text)] + sensitive_literals(text)):
        if start >= done:
            out += text[done:start], cover
        done = max(done, end)
    return "".join(out) + text[done:]


def secrets(text: Column) -> Column:
    """The findings of a text as one struct column (RESULT)."""

    @F.arrow_udf(RESULT)
    def found(texts: pa.Array) -> pa.Array:
        return pa.array([scan(text.as_py()) for text in texts], _ARROW)

    return found.asNondeterministic()(text)


def without_secrets(text: Column) -> Column:
    """The text with its secrets replaced by a mark."""

    @F.arrow_udf("string")
    def masked(texts: pa.Array) -> pa.Array:
        return pa.array([mask(text.as_py()) for text in texts], pa.string())

    return masked(text)
