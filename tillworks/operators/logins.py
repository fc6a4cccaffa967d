"""Login service operators: user resolution, session expiry and token issuance."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    inline,
    lit,
    min_by,
    pmod,
    struct,
    to_json,
    when,
)

from tillworks.functions.columns import let, evaluate_once
from tillworks.functions.counting import distinct_ids, id_range
from tillworks.functions.json_text import (
    ascii_json,
    has_key,
    strict_json,
    get_variant_field,
)
from tillworks.functions.times import HOUR, epoch_seconds, from_epoch_seconds
from tillworks.functions.tokens import (
    ISSUED_PREFIX,
    encode_segment,
    fingerprint,
    sign_token,
)
from tillworks.operators.orders import ACCEPTED, INVALID_BODY

# Default user for logins without a username, and the token lifetime in seconds.
GUEST = "guest"
TOKEN_LIFETIME_SECONDS = 3600


def with_claims(
    logins: DataFrame, lifetime_seconds: int = TOKEN_LIFETIME_SECONDS
) -> DataFrame:
    """Add status, user_name and exp. Any strict JSON object is accepted; there are no passwords.

    The user defaults to guest only if the `username` key is absent; an explicit null stays null.
    """
    parsed = logins.withColumn(
        "_body", evaluate_once(strict_json("body", "struct<username string>"))
    )
    is_object = col("_body").isNotNull()
    username = col("_body.username")
    resolved_user = when(has_key("body", "username", username), username).otherwise(
        GUEST
    )
    return parsed.select(
        *logins.columns,
        when(is_object, ACCEPTED).otherwise(INVALID_BODY).alias("status"),
        when(is_object, resolved_user).alias("user_name"),
        when(is_object, epoch_seconds("ts") + lifetime_seconds).alias("exp"),
    )


def filter_accepted_logins(logins: DataFrame) -> DataFrame:
    """Return the logins that are issued a token, with their claims."""
    return with_claims(logins).filter(col("status") == ACCEPTED)


def _user_claim() -> Column:
    """Encode the user claim as compact ASCII JSON, preserving its JSON type from the request."""
    username = col("user_name")

    def preserve_json_type(json_value: Column) -> Column:
        return when(json_value.startswith('"'), json_value).otherwise(
            coalesce(username, lit("null"))
        )

    # Fast path: most usernames can only have been JSON strings, so the body needs no reparsing.
    is_plain_string = username.rlike(r"^(?!true|false)[A-Za-z][\w.@ -]*+\z")
    reparsed_claim = let(
        let(to_json(get_variant_field("body", "username")), preserve_json_type),
        ascii_json,
    )
    return when(is_plain_string, concat(lit('"'), username, lit('"'))).otherwise(
        reparsed_claim
    )


def build_token_register(logins: DataFrame, signing_key: str) -> DataFrame:
    """Return each accepted login's claims and token fingerprint, without exposing the token."""
    exp = col("exp").cast("string")
    claims = concat(lit('{"user":'), _user_claim(), lit(',"exp":'), exp, lit("}"))
    token = sign_token(col("signed"), signing_key)
    return (
        filter_accepted_logins(logins)
        .withColumn("signed", concat(lit(ISSUED_PREFIX), encode_segment(claims)))
        .select(
            "request_id", "user_name", "exp", fingerprint(token).alias("token_sha256")
        )
        .distinct()
    )


def compute_peak_concurrent_logins(logins: DataFrame) -> DataFrame:
    """Return the login count, peak concurrency and time of the first peak for each clock hour.

    A login lasts one hour, so it emits +1 when issued, +1 at the start of the next clock hour and
    -1 on expiry. Each hour is therefore an independent running sum over at most 3,600 seconds.
    """
    login_counts = (
        filter_accepted_logins(logins)
        .groupBy(
            (col("exp") - TOKEN_LIFETIME_SECONDS).alias("start"), id_range("request_id")
        )
        .agg(distinct_ids("request_id").alias("logins"))
    )

    def floor_to_hour(epoch_second: Column) -> Column:
        return epoch_second - pmod(epoch_second, lit(HOUR))

    def make_event(
        epoch_second: Column, active_delta: int, issued_delta: int
    ) -> Column:
        return struct(
            epoch_second.alias("second"),
            (col("logins") * active_delta).alias("change"),
            (col("logins") * issued_delta).alias("issued"),
        )

    expiry = col("start") + TOKEN_LIFETIME_SECONDS
    events = array(
        make_event(col("start"), 1, 1),
        make_event(floor_to_hour(expiry), 1, 0),
        make_event(expiry, -1, 0),
    )
    active_count = F.sum("change").over(
        Window.partitionBy("hour_start").orderBy("second")
    )
    first_peak = min_by("second", struct(-col("live"), "second"))
    return (
        login_counts.select(inline(events))
        .groupBy("second")
        .agg(F.sum("change").alias("change"), F.sum("issued").alias("issued"))
        .withColumn("hour_start", from_epoch_seconds(floor_to_hour(col("second"))))
        .withColumn("live", active_count)
        .groupBy("hour_start")
        .agg(
            F.sum("issued").alias("issued_count"),
            F.max("live").alias("peak_live"),
            from_epoch_seconds(first_peak).alias("peak_at"),
        )
        .filter(col("peak_live") > 0)
    )
