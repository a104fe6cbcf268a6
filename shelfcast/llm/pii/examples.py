"""Generate labeled training lines that mix corpus words with synthetic PII and hard negatives.

All values are generated randomly from templates. The placeholders are # (digit), ^ (uppercase
letter), & (digit or uppercase letter), % (hex digit), * (any letter or digit), ~ (integer from 0
to 255), < (lowercase word) and > (capitalized word).
"""

import random
import string

from shelfcast.llm.pii.crf import Example
from shelfcast.llm.pii.rules import passes_luhn
from shelfcast.llm.pii.segments import TITLES

STREET_SUFFIXES = (
    "Street",
    "St",
    "Avenue",
    "Ave",
    "Road",
    "Rd",
    "Lane",
    "Drive",
    "Boulevard",
    "Way",
)
TOP_LEVEL_DOMAINS = ("com", "org", "net", "de", "fr", "es")

# Maps each PII kind to (value templates, context prefixes that may precede the value).
PII_TEMPLATES = {
    "email": (
        [
            f"{local}{at}{host}{dot}{domain}"
            for local in ("<", "<.<", "<.##", "<##", "<_<")
            for host in ("<", "<#.<")
            for at, dot in (
                ("@", "."),
                (" [at] ", " [dot] "),
                ("(at)", "."),
                (" at ", " dot "),
            )
            for domain in TOP_LEVEL_DOMAINS
        ],
        ["", "", "email: ", "contact ", "write to "],
    ),
    "ip": (
        ["~.~.~.~"] * 3
        + ["%%%%:" * 7 + "%%%%", "2001:db8::%%%%:%%%%", "fe80::%%%:%%%%:%%%%:#%%%"],
        ["", "", "IP ", "host ", "from "],
    ),
    "card": (
        [separator.join(["####"] * 4) for separator in ("", "", " ", "-")]
        + ["#" * 15, "#### ###### #####"],
        ["", "", "", "card ", "Visa ", "card number: "],
    ),
    "phone": (
        [
            "+# (###) ###-####",
            "+# ### ### ####",
            "+#-###-###-####",
            "+## ## #### ####",
            "+## ### #######",
            "+###########",
            "(###) ###-####",
            "###-###-####",
            "###.###.####",
            "0## #### ####",
            "0# ## ## ## ##",
            "0### #######",
        ],
        ["", "", "call ", "phone: ", "Tel. ", "fax "],
    ),
    "address": (
        [
            f"{house_number} {street_name} {suffix}"
            for house_number in ("#", "##", "###", "####")
            for street_name in (">", "> >")
            for suffix in STREET_SUFFIXES
        ],
        ["", "at ", "lives at ", "address: "],
    ),
    "iban": (
        ["^^" + "#" * 20, "^^## #### #### #### #### ##", "^^## ^^^^ #### #### #### ##"],
        ["", "IBAN ", "IBAN: ", "account "],
    ),
    "name": (
        [">", "> >", "> >", "> >->"],
        [f"{title.title()}{dot} " for title in TITLES for dot in ("", ".")]
        + ["my name is ", "Name: "] * 3,
    ),
    "secret": (
        [
            placeholder * length + "#"
            for placeholder in "%*"
            for length in (11, 19, 31, 39)
        ]
        + ["<_#" + "*" * 30],
        [
            f"{name}{separator}"
            for name in (
                "token",
                "api_key",
                "secret",
                "password",
                "Bearer",
                "access_key",
            )
            for separator in (' = "', "=", ": ", "='", " ")
        ],
    ),
    "ssn": (["###-##-####"], ["", "SSN ", "SSN: ", "social security number "]),
}

# API keys that are identifiable by their vendor prefix and need no preceding keyword.
API_KEY_TEMPLATES = ("AKIA" + "&" * 15 + "#", "ghp_#" + "*" * 35, "sk-#" + "*" * 31)

NON_PII_TEMPLATES = (
    "#",
    "##",
    "###",
    "####",
    "#####",
    "#.#",
    "#.##",
    "#,###",
    "#,###,###",
    "# ### ###",
    "$##.##",
    "####-##-##",
    "##/##/####",
    "##.##.####",
    "##:##",
    "##:##:##",
    "####-####",
    "##-##",
    "(####)",
    "version #.#",
    "Version #.#",
    "version #",
    "v#.#.##",
    "#.##.#",
    "^^ ^^-^^ #.#",
    "<#",
    "^#",
    "#th",
    "## > ####",
    "## > >",
    "### >",
    "> ##, ####",
    "page ###",
    "# ## ### ## # ### ##",
    "+##",
    "order ########",
    "id ##########",
    "ISBN 978-#-###-#####-#",
    "#.##############",
    "commit " + "%" * 40,
    "md5 " + "%" * 32,
    "sha256: " + "%" * 64,
    "%" * 40,
    "%%%%%%%",
    "*****#**",
    "%%%%%%%%-%%%%-%%%%-%%%%-%%%%%%%%%%%%",
    "dot <",
    "the dot com <",
    "name of >",
    "token = ##",
    "https://<.com/<#/###",
    "####-##-## ##:##:##",
    "#.# #.# #.# #.#",
    "~.~.~",
    "@<",
    "< @ #.##",
    "name >",
    "name. >",
    "## ms. >",
    "miss. >",
    "herr. >",
    "<########",
    "<##<###",
    "%" * 32,
    "*" * 19 + "#",
    "*" * 35 + "#",
    "#" * 7,
    "#" * 10,
    '< = "<-#"',
    "<='<-#'",
    "<=##",
    "<: <#",
    "(####, #, ##, ##, ##)",
    "<.<(#).<",
    "<[#]",
    "0x%%#%",
    "<-#",
)

COMMON_WORDS = "the of and to in is was for with on at by from please our your new see this".split()
WORD_SUFFIXES = ("",) * 10 + (*'..,,?;)"%&$', "!!", " |", "***", "###")
PLACEHOLDER_ALPHABETS = {
    "#": string.digits,
    "^": string.ascii_uppercase,
    "&": string.ascii_uppercase + string.digits,
    "%": string.hexdigits[:16],
    "*": string.ascii_letters + string.digits,
}


def generate_synthetic_examples(corpus_words: list[str], count: int) -> list[Example]:
    """Generate `count` deterministic lines, each mixing corpus words with a few synthetic values."""
    rng = random.Random(0)
    words = corpus_words + COMMON_WORDS * (1 + len(corpus_words) // 100)
    return [_line(words, rng) for _ in range(count)]


def _line(words: list[str], rng: random.Random) -> Example:
    text, spans = "", []
    use_uppercase = rng.random() < 0.08
    for _ in range(rng.randint(1, 3)):
        text += _generate_filler_text(words, rng.choice([0, 1, 1, 2, 2, 3]), rng)
        if rng.random() < 0.5:
            text += _fill_template(rng.choice(NON_PII_TEMPLATES), words, rng)
        else:
            kind = rng.choice(list(PII_TEMPLATES))
            value, prefix = (rng.choice(options) for options in PII_TEMPLATES[kind])
            if kind == "secret" and rng.random() < 0.3:
                value, prefix = rng.choice(API_KEY_TEMPLATES), ""
            value = _fill_template(value, words, rng)
            if kind == "card" and rng.random() < 0.5:
                digits = "".join(filter(str.isdigit, value[:-1]))
                value = value[:-1] + next(
                    d for d in string.digits if passes_luhn(digits + d)
                )
            if use_uppercase and kind not in ("name", "address"):
                value, prefix = value.upper(), prefix.upper()
            text += prefix + value
            spans.append((kind, len(text) - len(value), len(text)))
            text += prefix[-1] if prefix.endswith(("'", '"')) else ""
        text += rng.choice(WORD_SUFFIXES) + " "
    return text + _generate_filler_text(words, rng.randint(0, 3), rng), spans


def _generate_filler_text(words: list[str], count: int, rng: random.Random) -> str:
    return "".join(
        f"{rng.choice(words)}{rng.choice(WORD_SUFFIXES)} " for _ in range(count)
    )


def _fill_template(template: str, words: list[str], rng: random.Random) -> str:
    def expand_placeholder(char: str) -> str:
        if char in "<>":
            word = rng.choice(words)
            return (
                word.lower() if char == "<" else f"{word}e"[: max(len(word), 2)].title()
            )
        if char == "~":
            return str(rng.randrange(256))
        return rng.choice(PLACEHOLDER_ALPHABETS.get(char, char))

    return "".join(map(expand_placeholder, template))
