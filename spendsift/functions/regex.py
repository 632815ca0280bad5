"""Regex character classes and helpers for user-supplied patterns.

Rules, clauses and search patterns are written in Python regex syntax but run on the JVM, so the
few constructs whose syntax differs are translated here.
"""

import re
from re import _parser

from pyspark.sql import Column
from pyspark.sql.functions import regexp_replace

# Unicode White_Space plus the separators U+001C to U+001F.
WHITESPACE = "".join(filter(str.isspace, map(chr, range(0x3001))))

# Character class contents, without the enclosing brackets.
SPACE_CHARS = r"\p{IsWhite_Space}\x1c-\x1f"
WORD_CHARS = r"\p{L}\p{N}_"

# Matches one word character. U+10400 is already a letter, but listing it explicitly makes a JVM
# lookbehind step back by whole code points instead of splitting surrogate pairs.
WORD_CHAR_CLASS = f"[{WORD_CHARS}\U00010400]"

_PYTHON_SYNTAX_RE = re.compile(
    r"""(?P<escape>\\.)
      | \[(?P<set>\^?\]?(?:\\.|[^\]\\])*)\]
      | \(\?P<(?P<group>\w+)>
      | \(\?P=(?P<repeat>\w+)\)
      | \{,(?P<at_most>\d*)\}
      | (?<!\\[pPN])\{(?!\d+(?:,\d*)?\})""",
    re.VERBOSE | re.DOTALL,
)
_LITERAL_PATTERN = r"(?:[^\\.^$|?*+()\[\]{}]|\\[^0-9A-Za-z])+"


def to_jvm_pattern(pattern: str, *, ignore_case: bool = False) -> str:
    """Translate a Python regex to JVM syntax, with Unicode classes and only `\\n` as line terminator."""
    return ("(?iUd)" if ignore_case else "(?Ud)") + _PYTHON_SYNTAX_RE.sub(
        _translate_match, pattern
    )


def _translate_match(found: re.Match) -> str:
    text = found[found.lastgroup or 0]
    match found.lastgroup:
        case "escape":
            return r"\z" if text == r"\Z" else text
        case "set":
            return (
                "[" + re.sub(r"(\\.)|[\[&]", lambda m: m[1] or "\\" + m[0], text) + "]"
            )
        case "group":
            return f"(?<g{text.encode().hex()}>"
        case "repeat":
            return rf"\k<g{text.encode().hex()}>"
        case "at_most":
            return f"{{0,{text}}}"
        case _:
            return r"\{"


def extract_literal_phrases(pattern: str) -> list[str]:
    """Return the phrases of a literal alternation (`phrase|phrase|...`); empty for any other pattern."""
    if not re.fullmatch(rf"{_LITERAL_PATTERN}(?:\|{_LITERAL_PATTERN})*", pattern):
        return []
    return [
        re.sub(r"(?s)\\(.)", r"\1", phrase)
        for phrase in re.findall(_LITERAL_PATTERN, pattern)
    ]


def required_words(pattern: str) -> list[str]:
    """Return lowercase ASCII letter sequences such that every match contains one, ignoring case.

    Returns an empty list if the pattern has no useful literals or the JVM may parse it differently.
    """
    if re.search(r"\\\d|#", pattern):
        return []
    try:
        return _required_words(_parser.parse(pattern))
    except (re.error, OverflowError):
        return []


def _required_words(subpattern: _parser.SubPattern) -> list[str]:
    literal_text = "".join(
        chr(value) if opcode is _parser.LITERAL else " " for opcode, value in subpattern
    )
    candidates = [[word.lower()] for word in re.findall("[A-Za-z]{3,}", literal_text)]
    for opcode, value in subpattern:
        is_repeat = opcode in (_parser.MAX_REPEAT, _parser.MIN_REPEAT)
        if opcode is _parser.SUBPATTERN or (is_repeat and value[0] > 0):
            candidates.append(_required_words(value[-1]))
        elif opcode is _parser.BRANCH and all(
            branches := list(map(_required_words, value[1]))
        ):
            candidates.append([word for branch in branches for word in branch])
    return max(
        candidates, key=lambda words: min(map(len, words), default=0), default=[]
    )


def escape(text: Column) -> Column:
    """Escape regex metacharacters so that the resulting pattern matches `text` literally."""
    return regexp_replace(text, r"[\\.^$|?*+()\[\]{}]", r"\\$0")
