"""Column expressions for parsing and signing HS256 JSON Web Tokens (RFC 7519)."""

from __future__ import annotations

import base64
import hashlib
import re

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    concat,
    from_json,
    get,
    greatest,
    lit,
    octet_length,
    replace,
    schema_of_variant,
    sha2,
    split,
    struct,
    substr,
    substring,
    substring_index,
    try_to_binary,
    try_validate_utf8,
    unbase64,
    unhex,
    when,
)

from tillworks.functions.columns import as_column, let
from tillworks.functions.json_text import strict_json

# Authorization prefix, algorithm and JWT header shared by the gateway and the login service.
BEARER_PREFIX = "Bearer "
ALGORITHM = "HS256"
ISSUED_HEADER = '{"alg":"HS256","typ":"JWT"}'

ISSUED_PREFIX = (
    base64.urlsafe_b64encode(ISSUED_HEADER.encode()).decode().rstrip("=") + "."
)

_THREE_SEGMENTS = r"^[\w-]*+\.[\w-]*+\.[\w-]*+\z"
_PLAIN_CLAIMS = r'^\{"user":"[A-Za-z0-9_.@ -]*","exp":[1-9][0-9]{0,14}\}\z'
_ANY_CLAIMS = "struct<user string, exp variant, nbf variant, iat variant>"
_URL_SAFE = {"+": "-", "/": "_"}
_SHA256_BLOCK_BYTES = 64
_SIGNATURE_LENGTH = 43


def _strip_prefix(text: Column, prefix: str) -> Column:
    """Strip an ASCII `prefix` known to be present, slicing bytes to avoid counting characters."""
    return substr(text.cast("binary"), lit(len(prefix) + 1)).cast("string")


def has_bearer_prefix(header: Column | str) -> Column:
    """Check whether an Authorization header starts with the exact Bearer prefix; false if null."""
    return coalesce(as_column(header).startswith(BEARER_PREFIX), lit(False))


def bearer_token(header: Column | str) -> Column:
    """Strip one Bearer prefix, if any, without trimming; return null for a null or empty header."""
    header = as_column(header)
    token = _strip_prefix(header, BEARER_PREFIX)
    return when(header.startswith(BEARER_PREFIX), token).when(header != "", header)


def fingerprint(token: Column | str) -> Column:
    """Return a token's SHA-256 hex digest, which, unlike the token, is safe to store and show."""
    return sha2(token, 256)


def _replace_all(text: Column, replacements: dict[str, str]) -> Column:
    for old, new in replacements.items():
        text = replace(text, lit(old), lit(new))
    return text


def encode_segment(content: Column) -> Column:
    """Encode `content` as base64url without padding or line breaks."""
    return _replace_all(F.base64(content), {**_URL_SAFE, "=": "", "\r\n": ""})


def decode_segment(segment: Column) -> Column:
    """Decode a base64url segment to a string, returning null for invalid base64 or UTF-8."""
    content = try_to_binary(_replace_all(segment, {"-": "+", "_": "/"}), lit("base64"))
    return try_validate_utf8(content.cast("string"))


def hmac_sha256(message: Column, key: str) -> Column:
    """Compute an HMAC (RFC 2104) with two `sha2` calls, so that it runs in generated code.

    The padded key appears as two literals in the query plan. `tillworks.session` redacts them in
    printed plans; in other sessions, treat plans and event logs as being as sensitive as the key.
    """
    if not key:
        raise ValueError("a signing key is required")
    key_bytes = key.encode()
    if len(key_bytes) > _SHA256_BLOCK_BYTES:
        key_bytes = hashlib.sha256(key_bytes).digest()
    digest = message.cast("binary")
    for pad in (0x36, 0x5C):
        padded_key = bytes(
            byte ^ pad for byte in key_bytes.ljust(_SHA256_BLOCK_BYTES, b"\0")
        )
        digest = unhex(sha2(concat(lit(padded_key), digest), 256))
    return digest


def sign_token(unsigned_token: Column, key: str) -> Column:
    """Build a complete token by appending the signature to its `signing_input`."""
    signature = substring(
        F.base64(hmac_sha256(unsigned_token, key)), 1, _SIGNATURE_LENGTH
    )
    return concat(unsigned_token, lit("."), _replace_all(signature, _URL_SAFE))


def signing_input(token: Column) -> Column:
    """Return the `header.payload` part of a token, which the signature covers."""
    return substring_index(token, ".", 2)


def _decode_segment_at(token: Column, index: int) -> Column:
    return decode_segment(get(split(token, r"\."), index))


def header_error(token: Column) -> Column:
    """Validate the token's structure and header, returning an error code or null if they are valid.

    The code is 'malformed' if the token lacks exactly three segments or a parseable header, and
    'algorithm' if the header does not specify HS256.
    """

    def validate_header(header: Column) -> Column:
        is_unsupported = ~header["alg"].eqNullSafe(ALGORITHM)
        return when(header.isNull(), "malformed").when(is_unsupported, "algorithm")

    header = let(
        _decode_segment_at(token, 0),
        lambda text: strict_json(text, "struct<alg string>"),
    )
    return when(token.isNull() | ~token.rlike(_THREE_SEGMENTS), "malformed").when(
        ~has_issued_header(token), let(header, validate_header)
    )


def has_issued_header(token: Column) -> Column:
    """Check whether the header segment matches the one that the login service issues."""
    return token.startswith(ISSUED_PREFIX)


def _claims(user: Column, exp: Column, valid_from: Column) -> Column:
    return struct(
        user.alias("user"),
        exp.try_cast("bigint").alias("exp"),
        exp.try_cast("double").alias("expires"),
        valid_from.alias("starts"),
    )


def _is_absent_or_integer(claim: Column, text: Column) -> Column:
    """Check whether a claim is absent or a JSON integer.

    The variant distinguishes numbers from quoted digits; `text` distinguishes 1 from 1.0 at any
    magnitude.
    """
    is_integer = (schema_of_variant(claim) != "STRING") & text.rlike(r"^-?\d+\z")
    return claim.isNull() | is_integer.eqNullSafe(True)


def read_claims(token: Column) -> Column:
    """Parse the `user` and `exp` claims, plus the `starts` and `expires` times in epoch seconds.

    Return null unless the payload is a JSON object whose exp, nbf and iat are absent or integers.
    """

    def validate_claims(parsed: Column) -> Column:
        claims = parsed["claims"]
        raw_claims = parsed["texts"]
        exp_ok, nbf_ok, iat_ok = (
            _is_absent_or_integer(claims[name], raw_claims[name])
            for name in ("exp", "nbf", "iat")
        )
        valid_from = greatest(
            claims["nbf"].try_cast("double"), claims["iat"].try_cast("double")
        )
        has_valid_types = claims.isNotNull() & exp_ok & nbf_ok & iat_ok
        return when(has_valid_types, _claims(claims["user"], claims["exp"], valid_from))

    def parse_payload(text: Column) -> Column:
        raw_claims = from_json(text, "exp string, nbf string, iat string")
        return struct(
            strict_json(text, _ANY_CLAIMS).alias("claims"), raw_claims.alias("texts")
        )

    return let(let(_decode_segment_at(token, 1), parse_payload), validate_claims)


def plain_claims_text(unsigned_token: Column) -> Column:
    """Decode the payload of a `signing_input`.

    Return null unless it has the issued header and a valid base64 payload with no '-' or '_'.
    """
    segment = _strip_prefix(unsigned_token, ISSUED_PREFIX)
    is_plain = unsigned_token.rlike(rf"^{re.escape(ISSUED_PREFIX)}\p{{Alnum}}*\z")
    has_valid_length = (octet_length(unsigned_token) - len(ISSUED_PREFIX)) % 4 != 1
    return when(is_plain & has_valid_length, unbase64(segment).cast("string"))


def read_plain_claims(text: Column) -> Column:
    """Extract the same fields as `read_claims` without a JSON parser.

    Return null unless `text` is in the exact format that the login service writes.
    """
    user = _strip_prefix(substring_index(text, '"', 4), '{"user":"')
    exp = substring_index(substring_index(text, ":", -1), "}", 1).try_cast("bigint")
    return when(text.rlike(_PLAIN_CLAIMS), _claims(user, exp, lit(None).cast("double")))
