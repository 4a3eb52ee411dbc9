"""Synthetic labelled findings for bootstrapping a secret scanner before triaged data is available.

Randomly generated fake credentials and hard negatives are inserted into passages sampled from the
corpus, so the scanner learns the normal vocabulary of that corpus.
"""

from __future__ import annotations

import random
import re
import string
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from chatlens.llm.frames import hash_sample
from chatlens.llm.secrets import CONTEXT_CHARS, LABELLED_FINDINGS_SCHEMA
from chatlens.sources.tables import create_small_table

_PASSAGE_CHARS = 400
_HEX = "0123456789abcdef"
_ALPHANUMERIC = string.ascii_letters + string.digits
_BASE64 = _ALPHANUMERIC + "+/"
_URL_SAFE = _ALPHANUMERIC + "-_"

# Issuer token formats as (prefix, suffix alphabet, suffix length).
_ISSUER_TOKEN_FORMATS = (
    ("AIza", _URL_SAFE, 35),
    ("AKIA", string.ascii_uppercase + "234567", 16),
    ("eyJ", _URL_SAFE, 140),
    ("ghp_", _ALPHANUMERIC, 36),
    ("glpat-", _URL_SAFE, 20),
    ("sk-", _ALPHANUMERIC, 48),
    ("sk_live_", _ALPHANUMERIC, 24),
    ("xoxb-", _ALPHANUMERIC + "-", 50),
    ("-----BEGIN PRIVATE KEY-----\n", _BASE64, 400),
)
# Context templates; the braces mark the position of the value.
_CREDENTIAL_TEMPLATES = (
    'token = "{}"',
    "access_token={}",
    "api_key: {}",
    '"apikey": "{}",',
    "export SECRET_KEY={}",
    "client_secret = '{}'",
    "Authorization: Bearer {}",
    "https://api.example.com/items?token={}",
)
_QUOTED_PASSWORD_TEMPLATES = (
    'password = "{}"',
    "DB_PASSWORD='{}'",
    '"password": "{}",',
)
_PASSWORD_TEMPLATES = (
    *_QUOTED_PASSWORD_TEMPLATES,
    "passwd: {}",
    "pwd={};",
    "db://admin:{}@host",
)
_DATA_URI_TEMPLATES = (
    '<img src="data:image/png;base64,{}">',
    "url(data:font/woff;base64,{})",
)
_INTEGRITY_TEMPLATES = ('integrity="{}"', '"integrity": "{}",')
_URL_TEMPLATES = (
    "https://example.{}",
    '<a href="https://docs.example.{}">',
    "www.example.{}",
)
_DIGEST_TEMPLATES = (
    "commit {}",
    "sha256:{}",
    'checksum = "{}"',
    "md5 {}",
    "etag: {}",
    "id={}",
    "hash {}",
)
_BARE_TEMPLATES = ("{}",)
_PLACEHOLDERS = (
    "YOUR_API_KEY_HERE",
    "<insert-token>",
    "${SECRET_KEY}",
    "changeme",
    "my-password",
)
_PATHS = {
    True: (".env", "config/production.yml", "deploy/settings.py", "src/client.py"),
    False: (
        "docs/example.md",
        "tests/fixtures.py",
        "package-lock.json",
        "src/client.py",
    ),
}
_FALLBACK_TEXT = (
    "the service reads its settings when it starts and writes a short report about every request "
    "that it could not answer so please check the connection before you ask for more information"
)


def generate_synthetic_findings(
    docs: DataFrame,
    text_column: str = "text",
    path_column: str | None = None,
    n_findings: int = 4_000,
    seed: int = 0,
) -> DataFrame:
    """Generate ``n_findings`` labelled findings, using passages from at most that many documents.

    Null and very short texts are skipped. Falls back to built-in English text if none remain.
    """
    text = F.make_valid_utf8(text_column)
    start = (
        F.pmod(F.hash(text), F.greatest(F.length(text) - _PASSAGE_CHARS, F.lit(1))) + 1
    )
    path = F.coalesce(path_column, F.lit("")) if path_column else F.lit("")
    passage = F.substr(text, start, F.lit(_PASSAGE_CHARS))
    sample_df = hash_sample(
        docs.select(passage.alias("passage"), path.alias("path")), n_findings
    )
    contexts = [(row.passage.split(), row.path) for row in sample_df.dropna().collect()]
    contexts = [context for context in contexts if len(context[0]) >= 8] or [
        (_FALLBACK_TEXT.split(), "")
    ]
    rng = random.Random(seed)
    rows = [
        _generate_finding(rng, *contexts[i % len(contexts)]) for i in range(n_findings)
    ]
    return create_small_table(docs.sparkSession, rows, LABELLED_FINDINGS_SCHEMA)


def _generate_finding(
    rng: random.Random, words: list[str], path: str
) -> tuple[str, str, str, str, bool]:
    vocabulary = re.findall("[A-Za-z]{2,}", " ".join(words)) or _FALLBACK_TEXT.split()
    if rng.random() < 0.1:
        vocabulary = _FALLBACK_TEXT.split()

    def make_string(alphabet: str, length: int) -> str:
        return "".join(rng.choices(alphabet, k=length))

    def make_digest() -> str:
        return make_string(
            rng.choice([_HEX, _HEX, _HEX.upper()]), rng.choice([32, 40, 64])
        )

    def make_token() -> str:
        return make_string(rng.choice([_BASE64, _URL_SAFE]), rng.randint(16, 64))

    def make_placeholder() -> str:
        return rng.choice(
            [*_PLACEHOLDERS, *vocabulary[:3], rng.choice("x*0") * rng.randint(6, 40)]
        )

    def make_issuer_token() -> str:
        prefix, alphabet, length = rng.choice(_ISSUER_TOKEN_FORMATS)
        return prefix + make_string(alphabet, length)

    def make_password() -> str:
        if rng.random() < 0.5:
            return make_string(_ALPHANUMERIC + "!#$%&*", rng.randint(10, 24))
        return (
            rng.choice(vocabulary).title()
            + make_string(string.digits, 3)
            + make_string("!#$%&*", 1)
        )

    def make_punctuated_password() -> str:
        return make_string(_ALPHANUMERIC + "!#$%&*()[]<>:.?,,;; ", rng.randint(10, 24))

    def make_phrase() -> str:
        return " ".join(rng.choices(vocabulary, k=rng.randint(2, 7))).capitalize()

    def make_url_suffix() -> str:
        identifier = make_string(
            rng.choice([_URL_SAFE, _HEX, string.digits]), rng.randint(11, 44)
        )
        return "/".join(
            [
                rng.choice(["com", "org", "net"]),
                *rng.choices(vocabulary, k=2),
                identifier,
            ]
        )

    def make_compound_name() -> str:
        separator = rng.choice(["", "", "_", "-", "/"])
        parts = []
        length = rng.randint(20, 40)
        while len(separator.join(parts)) < length:
            parts.append(rng.choice(vocabulary))
        return separator.join(
            map(rng.choice([str.lower, str.lower, str.upper, str.title]), parts)
        )

    finding_specs: list[tuple[Callable[[], str], tuple[str, ...], bool]] = [
        (make_digest, _CREDENTIAL_TEMPLATES, True),
        (make_digest, _CREDENTIAL_TEMPLATES + _PASSWORD_TEMPLATES, True),
        (make_token, _CREDENTIAL_TEMPLATES, True),
        (make_issuer_token, _CREDENTIAL_TEMPLATES, True),
        (make_issuer_token, _BARE_TEMPLATES, True),
        (make_password, _PASSWORD_TEMPLATES, True),
        (make_punctuated_password, _QUOTED_PASSWORD_TEMPLATES, True),
        (make_phrase, (*_QUOTED_PASSWORD_TEMPLATES, 'key = "{}"'), False),
        (
            lambda: make_string(_BASE64, rng.randint(24, 400)),
            _DATA_URI_TEMPLATES,
            False,
        ),
        (
            lambda: f"sha{rng.choice([256, 384, 512])}-{make_string(_BASE64, 64)}",
            _INTEGRITY_TEMPLATES,
            False,
        ),
        (make_url_suffix, _URL_TEMPLATES, False),
        (make_digest, _DIGEST_TEMPLATES, False),
        (make_digest, _BARE_TEMPLATES, False),
        (
            lambda: str(uuid.UUID(int=rng.getrandbits(128))),
            _DIGEST_TEMPLATES + _BARE_TEMPLATES * 4,
            False,
        ),
        (
            lambda: make_string(
                rng.choice([string.digits, *"-_x0"]), rng.randint(20, 80)
            ),
            _BARE_TEMPLATES,
            False,
        ),
        (make_compound_name, _BARE_TEMPLATES, False),
        (make_compound_name, _BARE_TEMPLATES * 14 + _CREDENTIAL_TEMPLATES, False),
        (make_placeholder, _CREDENTIAL_TEMPLATES + _PASSWORD_TEMPLATES, False),
    ]
    make_value, templates, is_secret = rng.choice(finding_specs)
    template_prefix, template_suffix = rng.choice(templates).split("{}")
    pos = rng.randrange(len(words) + 1)
    before = " ".join([*words[:pos], template_prefix])
    after = " ".join([template_suffix, *words[pos:]])
    if rng.random() < 0.3:
        path = rng.choice(_PATHS[is_secret == (rng.random() < 0.8)])
    return make_value(), before[-CONTEXT_CHARS:], after[:CONTEXT_CHARS], path, is_secret
