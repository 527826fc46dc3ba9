"""Integer seat apportionment by the Sainte-Lague (Webster) method, over a whole table of any size or per group."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillworth.llm.frames import pack, unpack
from tillworth.operators.ranking import with_row_number


def with_seats(
    parties: DataFrame,
    votes: str,
    total_seats: Column,
    tie_break: str,
    house: Sequence[str] = (),
    name: str = "seats",
) -> DataFrame:
    """Allocate each group's seats to its parties by the highest quotients ``votes / (2 * seats held + 1)``.

    ``house`` lists the grouping columns. Ties go to the lower ``tie_break``, which must be unique within a group.
    Parties with no votes get no seats.

    Seats are not allocated iteratively. Rounding each party's share of a slightly smaller total gives a lower bound
    on its seats, and a slightly larger total gives an upper bound. Only the quotients between the bounds, about one
    per party, are ranked, so the cost scales with the number of parties rather than the number of seats.

    Each group is ranked in a single task. If ``house`` is empty, the whole table is ranked across partitions.
    """

    def sum_by_group(df: DataFrame, value: Column | str, keys: Sequence[str]) -> Column:
        return (
            F.sum(value).over(Window.partitionBy(*keys))
            if house
            else F.lit(df.agg(F.sum(value)).first()[0] or 0)
        )

    share = F.coalesce(
        F.try_divide(votes, sum_by_group(parties, votes, house)), F.lit(0.0)
    )
    margin = sum_by_group(parties, F.lit(1), house) / 2 + 1
    bounds_df = pack(
        parties,
        size=total_seats,
        sure=F.floor(share * F.greatest(total_seats - margin, F.lit(0)) + 0.5),
        most=F.floor(share * (total_seats + margin) + 0.5),
    )
    group_keys = [f"row.{column}" for column in house]
    candidates_df = bounds_df.withColumn(
        "open", F.col("size") - sum_by_group(bounds_df, "sure", group_keys)
    ).selectExpr(
        "*", "explode_outer(IF(most > sure, sequence(sure, most - 1), NULL)) AS held"
    )
    sort_keys = [
        F.expr(f"row.{votes} / (2 * held + 1)").desc_nulls_last(),
        f"row.{tie_break}",
    ]
    if house:
        ranked_df = candidates_df.withColumn(
            "rank",
            F.row_number().over(Window.partitionBy(*group_keys).orderBy(*sort_keys)),
        )
    else:
        ranked_df = with_row_number(candidates_df, sort_keys, "rank")
    allocated_df = ranked_df.groupBy("row", "sure").agg(
        F.expr("count_if(held IS NOT NULL AND rank <= open) AS won")
    )
    return unpack(allocated_df, **{name: F.col("sure") + F.col("won")})
