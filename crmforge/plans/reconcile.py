"""Compare the CRM's own sales reports with the sale lines behind them."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from crmforge.functions.cleanse import clean_number_or_zero
from crmforge.sources.exports import ORDER

# Report: its table, the figure that is compared, its name column and the sale line column with that name.
SALES_REPORTS = {
    "service": ("service_sales", "service_sales", "service_name"),
    "product": ("product_sale_totals", "net_retail_product_sales", "retail_product_name"),
    "package": ("package_sales", "net_package_sales", "package_name"),
    "membership": ("membership_sales", "net_total_membership_sales", "membership_name"),
    "client": ("client_sale_totals", "net_sales", "client_name"),
}


def reconcile_reports(line_items: DataFrame, reports: dict[str, DataFrame]) -> DataFrame:
    """Per report and name: the reported sales, the sum of the sale lines and their difference.

    ``reports`` holds the report tables by name.  Rows exported more than once count
    once.  A name found on one side only has a null on the other.  Names match
    exactly; unreadable amounts add nothing.
    """
    reported = None
    for report, (table, figure, name) in SALES_REPORTS.items():
        part = reports[table].drop(ORDER).distinct().select(
            F.lit(report).alias("report"), F.col(name).alias("name"), clean_number_or_zero(figure).alias("amount"))
        reported = part if reported is None else reported.unionByName(part)
    names = F.array(*[F.struct(F.lit(report).alias("report"), F.col(name).alias("name")) for report, (_, _, name) in SALES_REPORTS.items()])
    lines = (line_items.drop(ORDER).distinct()
             .select(F.explode(names).alias("of"), clean_number_or_zero("net_sales").alias("amount")).select("of.report", "of.name", "amount"))

    def total(df: DataFrame, out: str) -> DataFrame:
        return df.filter(F.col("name").isNotNull()).groupBy("report", "name").agg(F.round(F.sum("amount"), 2).alias(out))

    both = total(reported, "reported").join(total(lines, "computed"), ["report", "name"], "full")
    zero = F.lit(0.0)
    return both.select("report", "name", "reported", "computed",
                       F.round(F.coalesce("reported", zero) - F.coalesce("computed", zero), 2).alias("difference"))
