"""PII detection rules: anchor strings, and parsers that expand an anchor match to a full value and validate it.

A parser takes the text, the anchor's start and end, and `passed`, the offset it has already consumed up to. It returns
the start and end of the span it consumed and whether that span is valid. Parts of an invalid span are not retried.
"""

import ipaddress
import re
from collections.abc import Callable, Sequence
from string import ascii_letters, digits, hexdigits
from typing import NamedTuple

ParseResult = tuple[int, int, bool]
Parser = Callable[[str, int, int, int], ParseResult]

_MAILBOX_CHARS = frozenset(ascii_letters + digits + "._%+-")
_IPV6_CHARS = frozenset(hexdigits + ":")
_DOMAIN = re.compile(r"[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)+")
_OBFUSCATED_DOMAIN = re.compile(
    r" ?[A-Za-z0-9-]++(?:(?:\.| ?[\[(]dot[\])] ?)[A-Za-z0-9-]++)+", re.IGNORECASE
)
_HANDLE = re.compile(r"(?<![\w.%+@-])@[A-Za-z_][A-Za-z0-9_]{2,29}+(?![\w(@]|\.\w)")
_DOTTED_NUMBERS = re.compile(r"[0-9]++(?:\.[0-9]++){0,3}")
_GROUPED_DIGITS = re.compile(r"[0-9](?:[ -]?[0-9])*+")
_PHONE_NUMBER = re.compile(r"[0-9][ ().0-9-]+[0-9]")
_HEX_GROUPS = re.compile(r"[0-9A-Fa-f:]*+")
_IBAN_GROUP = re.compile(r" ?([A-Z0-9]{1,34})(?!\w)")
_URL_REST = re.compile(r"[^\s<>\"']*+")
_PERSONAL_URL = re.compile(
    r"^[^/?#]*@|/(?:~|@|users?/|profiles?/)\w|[?&](?:e-?mail|user|token|key|password)=."
)
_KEYWORD_SEPARATOR = re.compile(
    r"""["']?(?: (?:number|no\.?|is)\b){0,2} {0,3}(?P<sign>[:=#]?) {0,3}["']?""",
    re.IGNORECASE,
)
_HOUSE_AND_STREET = re.compile(
    r"(?<![\w.])[0-9]{1,5}[A-Za-z]?(?: [A-Z][\w'-]*| [0-9]+(?:st|nd|rd|th)){1,3}\Z"
)
_STREET_LOOKBACK_CHARS = 64


class Rule(NamedTuple):
    """A detection rule: the PII type, the lowercase anchors that trigger it, and its parser."""

    kind: str
    anchors: Sequence[str]
    parse: Parser


def _expand_left(text: str, start: int, passed: int, allowed_chars: frozenset) -> int:
    while start > passed and text[start - 1] in allowed_chars:
        start -= 1
    return start


def _extract_digits(value: str) -> str:
    return re.sub("[^0-9]+", "", value)


def _has_adjacent_alnum(text: str, start: int, end: int) -> bool:
    return text[max(start - 1, 0) : start].isalnum() or text[end : end + 1].isalnum()


def _parse_email(text: str, start: int, end: int, passed: int) -> ParseResult:
    mailbox_start = _expand_left(text, start, passed, _MAILBOX_CHARS)
    domain_match = mailbox_start < start and _DOMAIN.match(text, end)
    return (
        (mailbox_start, domain_match.end(), True)
        if domain_match
        else (start, end, False)
    )


def _parse_obfuscated_email(
    text: str, start: int, end: int, passed: int
) -> ParseResult:
    mailbox_end = start - text.endswith(" ", 0, start)
    mailbox_start = _expand_left(text, mailbox_end, passed, _MAILBOX_CHARS)
    domain_match = mailbox_start < mailbox_end and _OBFUSCATED_DOMAIN.match(text, end)
    return (
        (mailbox_start, domain_match.end(), True)
        if domain_match
        else (start, end, False)
    )


def _parse_handle(text: str, start: int, end: int, passed: int) -> ParseResult:
    match = _HANDLE.match(text, start)
    return (start, match.end(), True) if match else (start, end, False)


def _parse_ipv4(text: str, start: int, end: int, passed: int) -> ParseResult:
    match = _DOTTED_NUMBERS.match(text, start)
    octets = [octet.lstrip("0") for octet in match[0].split(".")]
    return (
        start,
        match.end(),
        len(octets) == 4 and all((len(octet), octet) <= (3, "255") for octet in octets),
    )


def _parse_ipv6(text: str, start: int, end: int, passed: int) -> ParseResult:
    start = _expand_left(text, start, passed, _IPV6_CHARS)
    end = _HEX_GROUPS.match(text, end).end()
    if sum(map(bool, text[start:end].split(":"))) < 3 or _has_adjacent_alnum(
        text, start, end
    ):
        return start, end, False
    try:
        ipaddress.IPv6Address(text[start:end])
    except ValueError:
        return start, end, False
    return start, end, True


def _parse_card(text: str, start: int, end: int, passed: int) -> ParseResult:
    match = _GROUPED_DIGITS.match(text, start)
    number = _extract_digits(match[0])
    luhn_terms = (
        sum(divmod(int(digit) << position % 2, 10))
        for position, digit in enumerate(reversed(number))
    )
    return start, match.end(), 12 <= len(number) <= 19 and sum(luhn_terms) % 10 == 0


def _parse_phone(text: str, start: int, end: int, passed: int) -> ParseResult:
    match = _PHONE_NUMBER.match(text, end)
    return (
        (start, match.end(), 9 <= len(_extract_digits(match[0])) <= 15)
        if match
        else (start, end, False)
    )


def _parse_url(text: str, start: int, end: int, passed: int) -> ParseResult:
    """Flag a URL as PII if it contains credentials, a user profile path, or an identity or secret query parameter."""
    url_body = _URL_REST.match(text, end)[0].rstrip(".,;:!?)]}")
    return start, end + len(url_body), bool(_PERSONAL_URL.search(url_body))


def _parse_street_address(text: str, start: int, end: int, passed: int) -> ParseResult:
    is_street_suffix = text[start + 1].isupper() and not text[end : end + 1].isalnum()
    match = is_street_suffix and _HOUSE_AND_STREET.search(
        text, max(passed, start - _STREET_LOOKBACK_CHARS), start
    )
    return (match.start(), end, True) if match else (start, end, False)


def _parse_iban(text: str, start: int, end: int, passed: int) -> ParseResult:
    """Step back from the check digits to the country code, then consume groups until the mod-97 checksum passes."""
    iban_start, iban = start - 2, ""
    if (
        iban_start < passed
        or not text[iban_start:start].isupper()
        or text[max(iban_start - 1, 0) : iban_start].isalnum()
    ):
        return start, end, False
    iban_end = iban_start
    while len(iban) < 34 and (match := _IBAN_GROUP.match(text, iban_end)):
        iban, iban_end = iban + match[1], match.end()
        if re.fullmatch("[A-Z]{2}[0-9]{2}[A-Z0-9]{11,30}", iban):
            if (
                int("".join(str(int(char, 36)) for char in iban[4:] + iban[:4])) % 97
                == 1
            ):
                return iban_start, iban_end, True
    return start, end, False


def _make_keyword_parser(
    value: str, validator: Callable[[str], bool], assigned: bool = False
) -> Parser:
    """Build a parser for a value that follows a keyword. If `assigned` is set, require a separator such as `=`."""
    pattern = re.compile(value)

    def parse(text: str, start: int, end: int, passed: int) -> ParseResult:
        separator = _KEYWORD_SEPARATOR.match(text, end)
        match = (
            not _has_adjacent_alnum(text, start, end)
            and (separator["sign"] or not assigned)
            and pattern.match(text, separator.end())
        )
        return (
            (match.start(), match.end(), validator(match[0]))
            if match
            else (start, end, False)
        )

    return parse


def _make_prefix_parser(value: str) -> Parser:
    """Build a parser for an access key whose prefix is the anchor."""
    pattern = re.compile(rf"(?<![A-Za-z0-9])(?:{value})(?![A-Za-z0-9])")

    def parse(text: str, start: int, end: int, passed: int) -> ParseResult:
        match = pattern.match(text, start)
        return (start, match.end(), True) if match else (start, end, False)

    return parse


def _is_valid_ssn(value: str) -> bool:
    number = _extract_digits(value)
    return (
        "001" <= number[:3] < "900"
        and number[:3] != "666"
        and number[3:5] != "00"
        and number[5:] != "0000"
    )


def _make_digit_count_validator(
    min_digits: int, max_digits: int
) -> Callable[[str], bool]:
    return lambda value: min_digits <= len(_extract_digits(value)) <= max_digits


RULES = (
    Rule("email", ["@"], _parse_email),
    Rule("ip", digits, _parse_ipv4),
    Rule("card", digits, _parse_card),
    Rule("phone", ["+"], _parse_phone),
    Rule("spelled_email", ["[at]", "(at)"], _parse_obfuscated_email),
    Rule("handle", ["@"], _parse_handle),
    Rule("ipv6", [":"], _parse_ipv6),
    Rule(
        "url",
        ["http://", "https://", "ftp://", "ssh://", "postgresql://", "mysql://"],
        _parse_url,
    ),
    Rule(
        "street",
        [" street", " avenue", " road", " lane", " drive", " boulevard"],
        _parse_street_address,
    ),
    Rule(
        "local_phone",
        ["tel", "phone", "telephone", "mobile", "fax"],
        _make_keyword_parser(
            r"\(?[0-9][ ().0-9-]*[0-9]", _make_digit_count_validator(7, 15)
        ),
    ),
    Rule("iban", digits, _parse_iban),
    Rule(
        "account",
        ["account", "acct", "routing"],
        _make_keyword_parser(
            _GROUPED_DIGITS.pattern, _make_digit_count_validator(6, 20)
        ),
    ),
    Rule(
        "ssn",
        ["ssn", "social security"],
        _make_keyword_parser(r"[0-9]{3}[ -]?[0-9]{2}[ -]?[0-9]{4}\b", _is_valid_ssn),
    ),
    Rule(
        "secret",
        ["password", "passwd", "secret", "token", "api_key", "apikey"],
        _make_keyword_parser(
            r"""[^\s"',;]*[^\s"',;.]""",
            lambda value: len(value) >= 6 and not value.isalpha(),
            assigned=True,
        ),
    ),
    Rule(
        "secret",
        ["akia", "ghp_"],
        _make_prefix_parser("AKIA[A-Z0-9]{16}|ghp_[A-Za-z0-9]{36}"),
    ),
)
KINDS = tuple(dict.fromkeys(rule.kind for rule in RULES))
