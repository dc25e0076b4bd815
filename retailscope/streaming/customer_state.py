"""Incremental customer table: merge new lines into per-customer totals, rescore all.

State under one folder:

* ``lines``     - every accepted clean line once, partitioned by (v, invoice_month).
                  A redelivered line_no is recognised by an anti-join that only
                  reads the invoice months present in the batch (copies share
                  their invoice_date), so old months are pruned, not scanned.
* ``invoices``  - every (customer_id, invoice) pair already counted, by v.
* ``totals``    - snapshot per version: exact spend, distinct invoices, last
                  purchase and home-country candidate per customer.
* ``customers`` - snapshot per version: the scored table (commit marker).

Applying version v reads the last committed version before v, so applying the
same batch again, or re-running a failed attempt, gives the same version.
Scores are ranks over all customers, so every version rescores everyone.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from retailscope.operators.cleaning import clean_lines
from retailscope.operators.rfm import reference_from_totals, rfm_from_totals, score_customers
from retailscope.streaming import versioned as V


class CustomerTableState:
    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root
        self.lines_root = os.path.join(root, "lines")
        self.invoices_root = os.path.join(root, "invoices")
        self.totals_root = os.path.join(root, "totals")
        self.customers_root = os.path.join(root, "customers")

    def committed(self) -> list[int]:
        return V.committed_versions(self.spark, self.customers_root)

    def current(self) -> DataFrame | None:
        v = V.latest(self.spark, self.customers_root)
        return None if v is None else V.read_snapshot(self.spark, self.customers_root, v)

    def apply(self, raw_batch: DataFrame, version: int) -> DataFrame:
        """Merge one batch of raw lines as ``version``; returns the scored table."""
        spark = self.spark
        committed = self.committed()
        if version in committed:
            # Already merged (a retried batch): nothing to do.
            return V.read_snapshot(spark, self.customers_root, version)
        done = [v for v in committed if v < version]
        base = done[-1] if done else None

        new = clean_lines(raw_batch, dedupe=True).withColumn(
            "invoice_month", F.date_format("invoice_date", "yyyy-MM")
        ).select("line_no", "invoice", "customer_id", "amount", "invoice_date", "country", "invoice_month")
        seen = V.read_partitions(spark, self.lines_root, done, new)
        if seen is not None:
            months = [r[0] for r in new.select("invoice_month").distinct().collect()]
            seen = seen.filter(F.col("invoice_month").isin(months)).select("invoice_month", "line_no")
            new = new.join(seen, ["invoice_month", "line_no"], "left_anti")
        V.append_partition(new, self.lines_root, version, ("invoice_month",))
        added = V.read_version_rows(spark, self.lines_root, version, new)

        pairs = added.filter(F.col("invoice").isNotNull()).select("customer_id", "invoice").distinct()
        seen_pairs = V.read_partitions(spark, self.invoices_root, done, pairs)
        if seen_pairs is not None:
            pairs = pairs.join(seen_pairs.select("customer_id", "invoice"), ["customer_id", "invoice"], "left_anti")
        V.append_partition(pairs, self.invoices_root, version)
        new_pairs = V.read_version_rows(spark, self.invoices_root, version, pairs)

        home = F.when(F.col("country").isNotNull(), F.struct("line_no", "country"))
        delta = added.groupBy("customer_id").agg(
            F.sum("amount").alias("spend"), F.max("invoice_date").alias("last_ts"), F.min(home).alias("home")
        )
        delta = delta.join(
            new_pairs.groupBy("customer_id").agg(F.count(F.lit(1)).alias("frequency")), "customer_id", "left"
        )
        if base is None:
            totals = delta.select(
                "customer_id",
                "spend",
                F.coalesce("frequency", F.lit(0)).cast("bigint").alias("frequency"),
                "last_ts",
                "home",
            )
        else:
            old = V.read_snapshot(spark, self.totals_root, base).alias("o")
            d = delta.alias("d")
            totals = old.join(d, F.col("o.customer_id") == F.col("d.customer_id"), "full").select(
                F.coalesce("o.customer_id", "d.customer_id").alias("customer_id"),
                (F.coalesce("o.spend", F.lit(0)) + F.coalesce("d.spend", F.lit(0))).cast("decimal(38,9)").alias("spend"),
                (F.coalesce("o.frequency", F.lit(0)) + F.coalesce("d.frequency", F.lit(0))).cast("bigint").alias("frequency"),
                F.greatest("o.last_ts", "d.last_ts").alias("last_ts"),
                F.least("o.home", "d.home").alias("home"),
            )
        totals = V.write_snapshot(totals, self.totals_root, version)
        scored = score_customers(rfm_from_totals(totals, reference_from_totals(totals)))
        return V.write_snapshot(scored, self.customers_root, version)
