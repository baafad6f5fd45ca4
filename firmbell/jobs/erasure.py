"""Enforce the retention policy that an email address is stored only for sending notifications."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmbell.jobs.history import compute_pending_subscriber_changes
from firmbell.jobs.journal import Journal
from firmbell.plans.erasure import (
    ADDRESS_LOCATIONS,
    get_address_status,
    addresses_to_erase,
    redact_log,
    logged_addresses,
    token_locations,
)
from firmbell.plans.steps import SUBSCRIBERS
from firmbell.sources.scratch import checkpoint
from firmbell.sources.warehouse import Warehouse


def _derive_erasure_secret(erased_df: DataFrame) -> str:
    """Hash the set of erased addresses into a secret that is stable across reruns and not revealed by the redacted logs."""
    hash_exprs = (F.bit_xor(F.xxhash64(F.lit(salt), "found")) for salt in range(2))
    return " ".join(map(str, erased_df.agg(*hash_exprs).first()))


def address_erasure_job(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    secret: str | None = None,
) -> DataFrame:
    """Write redacted copies of the logs, tokenizing every address that does not belong to a current subscriber.

    Current subscribers are those that would exist after ``subscriber_history_job``. Pending changes are computed but
    not applied, so this job writes no erased address to the output directory and queues no emails. Each address maps
    to the same token everywhere, so the redacted logs can still be analysed. Returns each token's locations and when
    its address last belonged to a subscriber. A rerun overwrites the copies. The operator is responsible for
    replacing the input logs with them.

    Tokens are keyed by ``secret``, which defaults to a digest of all erased addresses. Provide a secret if tokens must
    be stable across runs, or if so few addresses are erased that the whole set could be guessed.
    """
    warehouse = Warehouse(spark, data_dir, output_dir)
    journal = Journal(warehouse, SUBSCRIBERS)
    pending_changes, _ = compute_pending_subscriber_changes(journal)
    logs = {name: warehouse.read(name) for name in ADDRESS_LOCATIONS}
    addresses_df = logged_addresses(logs)
    status_df = get_address_status(*journal.preview(pending_changes))
    # Six joins read these addresses; the sort-merge hint stops each from broadcasting them through the driver.
    erased_df = checkpoint(addresses_to_erase(addresses_df, status_df)).hint("merge")
    secret = secret or _derive_erasure_secret(erased_df)
    tables = {
        f"cleaned_{name}": redact_log(name, log_df, erased_df, secret)
        for name, log_df in logs.items()
    }
    tables["erased_addresses"] = token_locations(addresses_df, erased_df, secret)
    warehouse.publish(
        "address_erasure",
        tables,
        replaces={name: warehouse.versions(name) for name in tables},
    )
    return warehouse.read("erased_addresses")
