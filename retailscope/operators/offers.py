"""Products that are often bought together with those a customer already has.

Pairs of products are counted once for everybody: each invoice's products meet in runs of bounded length,
so a huge invoice is spread over many tasks, and equal pairs are added up before they are shuffled.  A
customer's scores are sums of rows of that table of counts.  They are computed for blocks of products,
whose width follows from the number of products, so a task's part of the table has a fixed size.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from retailscope.operators.ranking import ordinal_rank
from retailscope.session import checkpoint

RUN = 256  # products of an invoice that meet the others in one row
CELLS = 1 << 20  # counts held by one task
CUSTOMERS = 20_000  # scored by one task


def numbered_products(lines: DataFrame) -> DataFrame:
    """``stock_code`` of every product, which starts with a digit, with its ``product`` number from 0 and the ``products`` in all."""
    codes = lines.filter(F.substring("stock_code", 1, 1).between("0", "9")).select("stock_code").distinct()
    ranked = ordinal_rank(codes, ["stock_code"], rank_col="rank", size_col="products")
    return ranked.select("stock_code", (F.col("rank") - 1).cast("int").alias("product"), "products")


def shared_invoices(baskets: DataFrame) -> DataFrame:
    """Number of invoices ``n`` that hold both ``p`` and ``q``, from distinct pairs of ``invoice`` and ``product``."""
    sets = baskets.groupBy("invoice").agg(F.collect_list("product").alias("all"))
    runs = sets.select("all", F.explode(F.sequence(F.lit(1), F.size("all"), F.lit(RUN))).alias("at"))
    runs = runs.select("all", F.slice("all", F.col("at"), F.lit(RUN)).alias("some")).repartition(F.xxhash64("some"))
    pairs = runs.select("all", F.explode("some").alias("p")).select("p", F.explode("all").alias("q"))
    return pairs.filter("p <> q").groupBy("p", "q").agg(F.count("*").alias("n"))


def product_offers(lines: DataFrame, customers: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` products most often on one invoice with those of each customer, who has none of them yet.

    ``lines`` are clean lines, copies allowed; ``customers`` has the ``customer_id`` of those who get an offer.
    """
    products = checkpoint(numbered_products(lines))
    first = products.first()
    width = max(1, CELLS // first["products"]) if first else 1
    total = first["products"] if first else 0
    bought = lines.join(products.select("stock_code", "product"), "stock_code")
    counts = shared_invoices(bought.filter("invoice is not null").select("invoice", "product").distinct())
    counts = counts.withColumn("block", F.floor(F.col("q") / width))
    own = bought.join(customers.select("customer_id"), "customer_id", "left_semi").groupBy("customer_id").agg(F.collect_set("product").alias("own"))
    own = checkpoint(own)
    parts = max(1, -(-own.count() // CUSTOMERS))
    part = F.explode(F.sequence(F.lit(0), F.lit(parts - 1))).alias("part")
    blocks = F.explode(F.sequence(F.lit(0).cast("long"), F.lit(max(0, total - 1) // width).cast("long"))).alias("block")

    def score(pairs: pd.DataFrame, buyers: pd.DataFrame) -> pd.DataFrame:
        products, found, sizes = [np.empty(0, np.int32)], [np.empty(0, np.int64)], []
        if len(pairs) and len(buyers):
            start = int(pairs["block"].iloc[0]) * width
            table = np.zeros((total, min(width, total - start)), np.int64)
            table[pairs["p"], pairs["q"] - start] = pairs["n"]
            for have in buyers["own"]:
                scores = table[have].sum(axis=0)
                scores[[p - start for p in have if 0 <= p - start < len(scores)]] = 0
                best = np.argsort(-scores, kind="stable")[:n]
                best = best[scores[best] > 0]
                products.append((best + start).astype(np.int32))
                found.append(scores[best])
                sizes.append(len(best))
        who = buyers["customer_id"].repeat(sizes).to_numpy() if sizes else []
        return pd.DataFrame({"customer_id": who, "product": np.concatenate(products), "score": np.concatenate(found)})

    pairs = counts.select("p", "q", "n", "block", part).groupBy("block", "part")
    buyers = own.withColumn("part", F.pmod(F.xxhash64("customer_id"), F.lit(parts)).cast("int")).select("*", blocks).groupBy("block", "part")
    found = pairs.cogroup(buyers).applyInPandas(score, "customer_id string, product int, score bigint")
    # Product numbers follow the order of the codes.
    rank = F.row_number().over(Window.partitionBy("customer_id").orderBy(F.desc("score"), "product"))
    best = found.withColumn("rank", rank).filter(F.col("rank") <= n)
    return best.join(products, "product").select("customer_id", "rank", "stock_code", "score")
