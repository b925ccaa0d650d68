"""Shunting-yard parser for SPDX license expressions such as ``MIT OR (GPL-2.0 WITH Classpath-exception-2.0)``."""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from enum import IntEnum
from typing import NamedTuple


class LicenseTerms(IntEnum):
    """License categories, from least to most restrictive. Unknown ranks last, as no permission can be assumed."""

    PUBLIC_DOMAIN = 0
    PERMISSIVE = 1
    WEAK_COPYLEFT = 2
    COPYLEFT = 3
    RESTRICTED = 4
    PROPRIETARY = 5
    UNKNOWN = 6


# License families grouped by terms. Labels are assigned to a family by longest prefix match.
LICENSE_FAMILIES = {
    LicenseTerms.PUBLIC_DOMAIN: ("0bsd", "cc0", "public-domain", "unlicense", "wtfpl"),
    LicenseTerms.PERMISSIVE: (
        "apache",
        "bsd",
        "bsl",
        "cc-by",
        "isc",
        "mit",
        "psf",
        "zlib",
    ),
    LicenseTerms.WEAK_COPYLEFT: ("cddl", "epl", "lgpl", "mpl"),
    LicenseTerms.COPYLEFT: ("agpl", "cc-by-sa", "eupl", "gfdl", "gpl", "odbl"),
    LicenseTerms.RESTRICTED: ("busl", "cc-by-nc", "cc-by-nd", "sspl"),
    LicenseTerms.PROPRIETARY: ("all-rights-reserved", "proprietary"),
}
# Exceptions that allow a work to be combined with others without extending its copyleft to them.
LINKING_EXCEPTIONS = (
    "autoconf-",
    "bison-",
    "classpath-",
    "font-",
    "gcc-",
    "linux-syscall-",
    "llvm-",
)

_TERMS_BY_FAMILY = {
    family: terms for terms, families in LICENSE_FAMILIES.items() for family in families
}
_PRECEDENCE = {"or": 1, "and": 2, "with": 3}
_TOKEN = re.compile(r"[ \t]*+([()]|[A-Za-z0-9]++(?:[.-][A-Za-z0-9]++)*+\+?)")
_OR_LATER = re.compile(
    r"(?i)[ \t]++or[ \t]++(?:any[ \t]++)?(?:later|newer|higher|above)\b(?:[ \t]++version\b)?"
)
# Matches an operator followed by two words, all of which could be part of an ordinary sentence.
_PROSE = re.compile(
    r"[ \t]*+(?:and|or|with)[ \t(]++([a-z-]++)(?:['’,]|[ \t]++(?!(?i:and|or|with)\b)\w)"
)


class LicenseGrant(NamedTuple):
    """The license labels in an expression and the least restrictive terms that satisfy it."""

    labels: frozenset[str]
    terms: LicenseTerms


def label_of(identifier: str) -> str:
    """Normalize an identifier: ``Apache-2.0`` to ``apache-2``, ``GPL-3.0+`` to ``gpl-3``, ``CC-BY-4.0`` to ``cc-by``."""
    name = re.sub(r"(\+|-only|-or-later)$", "", identifier.lower())
    return re.sub(r"-\d\.\d$" if name.startswith("cc") else r"\.0$", "", name)


def get_license_terms(label: str) -> LicenseTerms:
    """Return the terms of the label's license family, or ``UNKNOWN`` if no family matches."""
    parts = label.split("-", 3)
    prefixes = ("-".join(parts[:length]) for length in (3, 2, 1))
    return next(
        (_TERMS_BY_FAMILY[prefix] for prefix in prefixes if prefix in _TERMS_BY_FAMILY),
        LicenseTerms.UNKNOWN,
    )


def tokenize_expression(text: str, start: int, end: int) -> Iterator[str]:
    """Yield the lowercased tokens of the expression at ``start``."""
    return (token for token, _ in tokenize_with_offsets(text, start, end))


def tokenize_with_offsets(text: str, start: int, end: int) -> Iterator[tuple[str, int]]:
    """Yield ``(token, end offset)`` for the expression at ``start``. "Or later" is consumed with the preceding license.

    Tokenizing stops at the end of the line or where prose begins: at a word where an operator is expected, or at a
    lowercase operator that is followed by ordinary words instead of a license.
    """
    after_operand, depth = False, 0
    while match := _TOKEN.match(text, start, end):
        if after_operand and depth == 0 and _is_prose(text, start, end):
            return
        token, start = match[1].lower(), match.end()
        depth += (token == "(") - (token == ")")
        if after_operand and (depth < 0 or token != ")" and token not in _PRECEDENCE):
            return
        after_operand = token != "(" and token not in _PRECEDENCE
        if after_operand and (or_later_match := _OR_LATER.match(text, start, end)):
            start = or_later_match.end()
        yield token, start


def _is_prose(text: str, start: int, end: int) -> bool:
    if not (match := _PROSE.match(text, start, end)):
        return False
    return get_license_terms(match[1]) == LicenseTerms.UNKNOWN and not match[
        1
    ].startswith(("licenseref-", *LINKING_EXCEPTIONS))


def to_postfix(tokens: Iterable[str]) -> list[str]:
    """Convert infix tokens to postfix order. ``with`` has the highest precedence, then ``and``, then ``or``.

    Raises ``ValueError`` if the tokens do not form a valid expression.
    """
    output = []
    operator_stack = []
    expects_operand = True
    for token in tokens:
        if expects_operand == (token == ")" or token in _PRECEDENCE):
            raise ValueError(f"{token!r} is out of place")
        expects_operand = token == "(" or token in _PRECEDENCE
        if token == ")":
            while operator_stack and operator_stack[-1] != "(":
                output.append(operator_stack.pop())
            if not operator_stack:
                raise ValueError("a bracket was never opened")
            operator_stack.pop()
        elif expects_operand:
            while (
                token != "("
                and operator_stack
                and _PRECEDENCE.get(operator_stack[-1], 0) >= _PRECEDENCE[token]
            ):
                output.append(operator_stack.pop())
            operator_stack.append(token)
        else:
            output.append(token)
    if expects_operand or "(" in operator_stack:
        raise ValueError("the expression is unfinished")
    return output + operator_stack[::-1]


def evaluate_postfix(postfix: Iterable[str]) -> LicenseGrant:
    """Evaluate a postfix license expression.

    ``or`` takes the less restrictive operand and ``and`` the more restrictive one. A linking exception downgrades
    copyleft to weak copyleft.
    """
    stack: list[tuple[LicenseTerms, str | None]] = []
    identifiers = []
    for token in postfix:
        if token not in _PRECEDENCE:
            identifiers.append(token)
            stack.append((get_license_terms(label_of(token)), token))
            continue
        (right, exception), (left, _) = stack.pop(), stack.pop()
        if token != "with":
            stack.append(
                (min(left, right) if token == "or" else max(left, right), None)
            )
        elif exception is None:
            raise ValueError("'with' must be followed by the name of an exception")
        else:
            identifiers.pop()
            is_downgraded = left == LicenseTerms.COPYLEFT and exception.startswith(
                LINKING_EXCEPTIONS
            )
            stack.append((LicenseTerms.WEAK_COPYLEFT if is_downgraded else left, None))
    return LicenseGrant(frozenset(map(label_of, identifiers)), stack[0][0])
