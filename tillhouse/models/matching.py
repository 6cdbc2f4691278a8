"""Entity resolution: find customer accounts that belong to the same person.

Each pair of accounts is scored as the log odds of a match (Fellegi and Sunter, 1969). Agreements on name (allowing
one typo), address, email token and order time are each weighted by their rarity across all accounts. A name alone
is never sufficient, because different people share names. Neither is an address, because households share one, and
a high-frequency address provides almost no evidence.

Blocking keys combine each of an account's addresses and email tokens with its name and every single-character
deletion of that name. All pairs within a block are scored, unless an upper bound on the score rules out a match.
"""

from math import ceil

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, count_distinct, expr, lit, xxhash64

from tillhouse.concurrency import run_concurrently
from tillhouse.functions import exprs
from tillhouse.functions.times import microseconds_between_sql
from tillhouse.operators.balance import skew_join
from tillhouse.operators.components import connected_components, with_group_totals
from tillhouse.operators.pairs import count_pairs
from tillhouse.reports.customers import normalized_address
from tillhouse.sources.scratch import materialize
from tillhouse.sources.tables import DataDir, Shop

# Added to the account count to get the population size, so that small shops are scored consistently.
PRIOR_ACCOUNTS = 10_000
DUPLICATE_ACCOUNT_RATE = 0.05

# Probabilities that two accounts of the same person have the same first or last name, differ by one specific typo,
# share a signal of each kind, and each have an address that the other lacks.
SAME_NAME_PROB = 0.8
TYPO_PROB = 0.01
SHARED_SIGNAL_PROBS = {"home": 0.8, "email": 0.3, "session": 0.05}
DIFFERENT_ADDRESS_PROB = 0.1
# Probability that two people in the same household share a last name.
FAMILY_NAME_PROB = 0.5
SESSION_MINUTES = 10

# Accented Latin letters and the ASCII equivalents that they are often typed as.
_ACCENTED_CHARS = "àáâãäåçèéêëìíîïñòóôõöøùúûüýÿ"
_UNACCENTED_CHARS = "aaaaaaceeeeiiiinoooooouuuuyy"

_NAME_VARIANTS_SQL = """explode(array_distinct(transform(sequence(0, length(first || last)),
    kept -> left(first || last, kept) || substr(first || last, kept + 2)))) AS spelling"""


def _normalize_text_sql(text: str) -> str:
    return f"translate(lower({text}), '{_ACCENTED_CHARS}', '{_UNACCENTED_CHARS}')"


def find_matching_accounts(
    customers: DataFrame, address_changes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return each matching account pair as `customer_id` and `hub` (the lower id), with its `log_odds`."""
    name_exprs = (
        rf"regexp_replace({_normalize_text_sql(f'{part}_name')}, r'\P{{L}}', '') AS {part}"
        for part in ("first", "last")
    )
    normalized = customers.selectExpr("customer_id", "email", *name_exprs).filter(
        "first || last != ''"
    )
    population, accounts, signals = run_concurrently(
        customers.sparkSession,
        lambda: customers.count() + PRIOR_ACCOUNTS,
        lambda: materialize(_with_name_counts(normalized, address_changes)),
        lambda: _find_shared_signals(normalized, address_changes, orders),
    )
    pairs = materialize(_candidate_pairs(accounts, signals, population))

    scored_pairs = _score_shared_signals(pairs, signals, population)
    for key, side in ("customer_id", "one"), ("hub", "other"):
        scored_pairs = skew_join(
            scored_pairs,
            accounts.selectExpr(f"customer_id AS {key}", f"struct(*) AS {side}"),
            key,
        )
    first_name_score, last_name_score = (
        _name_log_ratio_sql(part, population) for part in ("first", "last")
    )
    name_score = f"""least({first_name_score} + least({last_name_score}, ln(housemates / {FAMILY_NAME_PROB})),
                      ln({population} / greatest(least(one.full_count, other.full_count) - 1, 1)))"""
    address_penalty = f"if(least(one.homes, other.homes) > common_homes, ln({DIFFERENT_ADDRESS_PROB}), 0)"
    log_odds = f"ln({DUPLICATE_ACCOUNT_RATE}D / {population}) + {name_score} + traces + {address_penalty} AS log_odds"
    return scored_pairs.selectExpr("customer_id", "hub", log_odds).filter(
        "log_odds > 0"
    )


def _candidate_pairs(
    accounts: DataFrame, signals: DataFrame, population: int
) -> DataFrame:
    """Return the pairs that share a blocking key (`file`) and could score above 0.

    A pair sharing only one kind of signal can match only if its rarest shared signal and its rarer full name are
    selective enough together (`telling`). Any other match needs a shared signal of a second kind, so the remaining
    accounts are blocked again on two signals. This avoids pairing same-name accounts that share only a
    high-frequency address.
    """
    max_frequency_product = ceil(
        DUPLICATE_ACCOUNT_RATE * max(SHARED_SIGNAL_PROBS.values()) * population
    )
    is_selective = f"(users - 1) * greatest(full_count - 1, 1) <= {max_frequency_product} AS telling"
    blocks = skew_join(
        signals.filter("kind != 'session'"), accounts, "customer_id"
    ).selectExpr("*", _NAME_VARIANTS_SQL)
    blocks = blocks.selectExpr(
        "customer_id", "kind", "xxhash64(trace, spelling) AS file", is_selective
    )
    blocks = materialize(
        skew_join(
            blocks, blocks.groupBy("file").count().filter("count > 1"), "file", "semi"
        )
    )

    selective_accounts = blocks.filter("telling").selectExpr(
        "file", "customer_id AS partner"
    )
    one_signal_pairs = skew_join(blocks, selective_accounts, "file").filter(
        "customer_id != partner"
    )
    one_signal_pairs = one_signal_pairs.selectExpr(
        "greatest(customer_id, partner)", "least(customer_id, partner)"
    )

    second_signals = signals.selectExpr("customer_id", "kind AS second_kind", "trace")
    sub_blocks = skew_join(
        second_signals, blocks.filter("NOT telling"), "customer_id"
    ).filter("kind < second_kind")
    two_signal_pairs = count_pairs(
        sub_blocks.selectExpr("customer_id", "xxhash64(file, trace) AS file"),
        "file",
        "customer_id",
    )
    return (
        one_signal_pairs.union(two_signal_pairs.select("high", "low"))
        .toDF("customer_id", "hub")
        .distinct()
    )


def _with_name_counts(normalized: DataFrame, address_changes: DataFrame) -> DataFrame:
    """Return each account with its distinct address count (`homes`) and its first, last and full name frequencies."""
    address_counts = address_changes.groupBy("customer_id").agg(
        count_distinct(xxhash64(normalized_address())).alias("homes")
    )
    names = normalized.selectExpr(
        "customer_id", "first", "last", "first || ' ' || last AS full"
    )
    accounts = names.join(address_counts, "customer_id", "left").fillna(0, "homes")
    for part in ("first", "last", "full"):
        accounts = skew_join(
            accounts, names.groupBy(part).agg(count("*").alias(f"{part}_count")), part
        )
    return accounts


def _name_log_ratio_sql(part: str, population: int) -> str:
    """Build SQL for the log-likelihood ratio of the two spellings under a match versus a non-match.

    A non-match requires the rarer spelling to be a real name. That probability is estimated from its frequency
    in other accounts, with a floor that is higher for short names.
    """
    is_same = f"one.{part} = other.{part}"
    frequency = f"greatest(least(one.{part}_count, other.{part}_count) - int({is_same}), 1) / {population}"
    chance_prob = f"greatest({frequency}, pow(5, -least(length(one.{part}), length(other.{part}))))"
    return f"ln(if({is_same}, {SAME_NAME_PROB}D, {TYPO_PROB}D) / {chance_prob})"


def _find_shared_signals(
    normalized: DataFrame, address_changes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return the addresses, email tokens and order sessions that each account shares with other accounts.

    `trace` is the signal's hash and `users` is the number of accounts that have it. For sessions, `tries` is the
    account's session count, since each is a chance to overlap with another account. For other signals it is 1.
    """
    email_tokens = rf"""regexp_extract_all({_normalize_text_sql("substring_index(email, '@', 1)")}, r'\p{{L}}{{4,}}', 0)"""
    name_forms = "array(first, last, first || last, last || first)"
    is_name = f"exists({name_forms}, name -> contains(name, word) OR levenshtein(name, word) <= 2)"
    non_name_tokens = f"filter({email_tokens}, word -> NOT {is_name})"
    session_bucket = f"{microseconds_between_sql("TIMESTAMP_NTZ '1970-01-01'", 'order_date')} DIV {SESSION_MINUTES * 60_000_000}"
    signals = materialize(
        address_changes.select(
            "customer_id",
            lit("home").alias("kind"),
            xxhash64(normalized_address()).alias("trace"),
        )
        .union(
            normalized.selectExpr(
                "customer_id",
                "'email'",
                f"explode(transform({non_name_tokens}, word -> xxhash64(word)))",
            )
        )
        .union(
            orders.selectExpr("customer_id", "'session'", f"xxhash64({session_bucket})")
        )
        .distinct()
    )
    user_counts = (
        signals.groupBy("trace").agg(expr("count(*) AS users")).filter("users > 1")
    )
    session_counts = signals.groupBy("customer_id").agg(
        expr("count_if(kind = 'session') AS sessions")
    )
    shared = skew_join(
        skew_join(signals, user_counts, "trace"), session_counts, "customer_id"
    )
    shared = shared.selectExpr(
        "* EXCEPT (sessions)", "if(kind = 'session', sessions, 1) AS tries"
    )
    return materialize(shared, replacing=signals)


def _score_shared_signals(
    pairs: DataFrame, signals: DataFrame, population: int
) -> DataFrame:
    """Score each pair by its rarest shared signal of each kind, and count its shared addresses and co-residents."""
    hub_signals = signals.selectExpr(
        "customer_id AS hub", "trace", "tries AS hub_tries"
    )
    shared = skew_join(pairs, signals, "customer_id").join(
        hub_signals, ["hub", "trace"]
    )
    chance_prob = f"(users - 1) * tries * hub_tries / {population}"
    signal_scores = (
        f"greatest(max(if(kind = '{kind}', ln({match_prob}D / ({chance_prob})), 0)), 0)"
        for kind, match_prob in SHARED_SIGNAL_PROBS.items()
    )
    return shared.groupBy("customer_id", "hub").agg(
        *exprs(
            f"{' + '.join(signal_scores)} AS traces",
            "count_if(kind = 'home') AS common_homes",
            f"min(if(kind = 'home', users - 1, {population})) AS housemates",
        )
    )


def resolve_identities(
    customers: DataFrame, address_changes: DataFrame, orders: DataFrame
) -> DataFrame:
    """Return one row per account for each person with multiple accounts.

    `person_id` is the person's lowest customer id, and `main_customer_id` is the account to keep, the one with
    the latest order. Counts are aggregated over all of the person's accounts.
    """
    order_stats = orders.groupBy("customer_id").agg(
        *exprs("count(*) AS orders", "max(order_date) AS last_order")
    )
    members = (
        connected_components(
            find_matching_accounts(customers, address_changes, orders),
            "customer_id",
            "hub",
        )
        .join(customers, "customer_id")
        .join(order_stats, "customer_id", "left")
    )
    return with_group_totals(
        members,
        "max(struct(last_order, customer_id)).customer_id AS main_customer_id",
        "count(*) AS account_count",
        "count_if(is_blocked) AS blocked_count",
        "coalesce(sum(orders), 0) AS order_count",
    ).selectExpr(
        "customer_id",
        "group_id AS person_id",
        "main_customer_id",
        "account_count",
        "blocked_count",
        "order_count",
    )


def match_duplicate_customers(spark: SparkSession, data_dir: DataDir) -> DataFrame:
    """Find accounts that belong to the same person despite different emails and misspelt names."""
    shop = Shop(spark, data_dir)
    return resolve_identities(shop.customers, shop.address_changes, shop.orders)
