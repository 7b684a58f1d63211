"""Top-k member pairs by number of shared groups, without listing all pairs.

Input are distinct (group, member) memberships, for example (title, person).
The shared count of two members is bounded by each member's own group count,
so a pair can only reach a shared count of ``t`` when both members belong to
at least ``t`` groups.  The search therefore:

1. takes a first bound ``t`` from the member degrees (the degree of the
   ``4k``-th busiest member) and counts, exactly, the pairs among members of
   degree >= ``t`` only;
2. if at least ``k`` of them share >= ``t`` groups, every pair that could be
   in the top ``k`` has been counted, and the answer is exact;
3. otherwise the ``k``-th best count found so far (or 1) is a lower bound for
   the true ``k``-th best; one more round at that bound is exact.

Members of huge groups are thus paired only when they are busy enough to
matter, instead of every group emitting all of its member pairs.  Each round
is one join on the group key followed by an aggregation on the pair.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from screenstats.session import cut_lineage


def _degrees(memberships: DataFrame, member: str) -> DataFrame:
    """Groups per member, kept for the rounds of one search."""
    return memberships.groupBy(member).agg(F.count(F.lit(1)).alias("deg")).persist(StorageLevel.MEMORY_AND_DISK)


def _busy(memberships: DataFrame, degrees: DataFrame, member: str, degree: int) -> DataFrame:
    return memberships.join(degrees.filter(F.col("deg") >= degree).select(member), member, "left_semi")


def _first_bound(degrees: DataFrame, k: int) -> int:
    row = degrees.orderBy(F.desc("deg")).limit(4 * k).agg(F.min("deg")).first()
    return max(1, int(row[0] or 1))


def top_shared_pairs(
    left: DataFrame,
    right: DataFrame | None,
    k: int,
    *,
    group: str,
    member: str,
    names: tuple[str, str],
    count_name: str,
) -> DataFrame:
    """The ``k`` pairs sharing the most groups, ties by the two names ascending.

    With ``right=None`` pairs are unordered within ``left`` (first name below
    the second in binary order); otherwise pairs are (left member, right
    member) with the two members different.
    """
    a, b = names
    symmetric = right is None
    right = left if symmetric else right
    left_deg = _degrees(left, member)
    right_deg = left_deg if symmetric else _degrees(right, member)

    def counted(bound: int) -> DataFrame:
        l = _busy(left, left_deg, member, bound).select(group, F.col(member).alias(a))
        r = _busy(right, right_deg, member, bound).select(group, F.col(member).alias(b))
        cond = F.col(a) < F.col(b) if symmetric else F.col(a) != F.col(b)
        return l.join(r, group).filter(cond).groupBy(a, b).agg(F.count(F.lit(1)).alias(count_name))

    order = [F.desc(count_name), F.asc(a), F.asc(b)]
    bound = min(_first_bound(left_deg, k), _first_bound(right_deg, k))
    while True:
        pairs = counted(bound).persist(StorageLevel.MEMORY_AND_DISK)
        reached = pairs.filter(F.col(count_name) >= bound).count()
        if reached >= k or bound == 1:
            top = cut_lineage(pairs.orderBy(*order).limit(k), "top-pairs")
            for cached in (pairs, left_deg, right_deg):
                cached.unpersist()
            return top.orderBy(*order)
        kth = pairs.orderBy(*order).limit(k).agg(F.min(count_name), F.count(F.lit(1))).first()
        pairs.unpersist()
        bound = int(kth[0]) if kth[1] >= k else 1
