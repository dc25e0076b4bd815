"""Physical-plan checks: the customer table stays on the JVM and shuffles lines once."""

from retailscope.operators import rfm as R
from retailscope.plans.inputs import clean, customers


def plan_text(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_customer_totals_shuffle_lines_once(spark, data_root):
    lines = clean(spark, f"{data_root}/sf0.001", dedupe=False)
    text = plan_text(R.customer_totals(lines))
    exchanges = [line for line in text.splitlines() if "Exchange hashpartitioning" in line]
    assert len(exchanges) == 2, text
    # Lines move once, by (customer, invoice); only per-customer partials move again.
    assert sum("invoice" in e for e in exchanges) == 1


def test_filters_reach_the_scan(spark, data_root):
    lines = clean(spark, f"{data_root}/sf0.001", dedupe=False).select("customer_id", "invoice")
    text = lines._jdf.queryExecution().executedPlan().toString()
    assert "PushedFilters: [IsNotNull(customer_id)" in text
    assert "ReadSchema: struct<invoice:string,quantity:bigint,price:double,customer_id:double>" in text


def test_customer_table_has_no_python_udf(spark, data_root):
    text = plan_text(customers(spark, f"{data_root}/sf0.001"))
    assert "BatchEvalPython" not in text and "ArrowEvalPython" not in text
