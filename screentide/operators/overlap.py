"""Shared user counts for pairs of applications.

Pair generation is quadratic in the number of applications per user, and one user ID can represent
thousands of devices. Only candidate pairs are therefore generated, in tiles of bounded size, and
the remaining shared users are counted with lookups. All counts are exact.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import DataFrame

from screentide.functions.expressions import (
    content_checksum_sql,
    named,
    all_not_null_sql,
)
from screentide.operators.combining import join_lookup, union_by_name
from screentide.operators.ordering import top_n_per_group
from screentide.workspace import materialize

# Target applications per tile. Users with more than this are "wide" and are split across tiles.
TILE_SIZE = 64

MEMBER_KEY = ("user_id", "application")
PAIR_KEY = ("application", "other_application")

# Builds a predicate on `users` and `other_users` from a SQL expression for the shared user count.
# It must be monotonic: if it holds for one count, it must hold for all higher counts.
Threshold = Callable[[str], str]


@dataclass(frozen=True)
class Audiences:
    """User-application memberships and audience sizes."""

    # One row per (user_id, application).
    members: DataFrame
    # One row per application, with its number of `users`.
    sizes: DataFrame

    @classmethod
    def of(cls, activity: DataFrame) -> "Audiences":
        """Materialize both tables from one scan of the activity, partitioning members by user."""
        valid_members = activity.where(all_not_null_sql(*MEMBER_KEY)).select(
            *MEMBER_KEY
        )
        members = materialize(valid_members.distinct().hint("rebalance", "user_id"))
        sizes = materialize(
            members.groupBy("application").agg(*named(users="count(*)"))
        )
        return cls(members, sizes)

    def without_twins(self, min_users: int) -> tuple["Audiences", DataFrame]:
        """Deduplicate applications that have identical audiences of at least `min_users` users.

        Each group is represented by the application that sorts first. Returns the representatives'
        audiences, whose sizes include the group's application count as `twins`, and a mapping of
        every application to its `users` count and representative (`leader`).
        """
        fingerprint = f"struct({content_checksum_sql('user_id')}, if(count(*) < {min_users}, application, ''))"
        fingerprinted = materialize(
            self.members.groupBy("application").agg(
                *named(users="count(*)", mark=fingerprint)
            )
        )
        representatives = materialize(
            fingerprinted.groupBy("mark", "users").agg(
                *named(leader="min(application)", twins="count(*)")
            )
        )
        sizes = representatives.selectExpr("leader AS application", "users", "twins")
        members = join_lookup(
            self.members, sizes.select("application"), ["application"], "semi"
        )
        app_mapping = join_lookup(
            fingerprinted, representatives.select("mark", "leader"), ["mark"], "inner"
        )
        return Audiences(members, sizes), materialize(app_mapping.drop("mark"))

    def user_count(self) -> int:
        """Return the number of distinct users."""
        return self.members.select("user_id").distinct().count()

    def members_of_large(self, min_users: int) -> DataFrame:
        """Return the members of applications with at least `min_users` users."""
        eligible_apps = self.sizes.where(f"users >= {min_users}")
        return join_lookup(self.members, eligible_apps, ["application"], "semi")


def symmetrize_pairs(pairs: DataFrame) -> DataFrame:
    """Return each application pair in both directions."""
    first, second = PAIR_KEY
    return pairs.selectExpr(
        f"stack(2, {first}, {second}, {second}, {first}) AS ({first}, {second})",
        *(name for name in pairs.columns if name not in PAIR_KEY),
    )


def _build_tiles(members: DataFrame, tile_expr: str) -> DataFrame:
    return members.groupBy("user_id", *named(tile=tile_expr)).agg(
        *named(
            basket="sort_array(collect_list(struct(application, users, wide_users)))"
        )
    )


def _pairs_within_tiles(tiles: DataFrame) -> DataFrame:
    return tiles.selectExpr("basket", "posexplode(basket) AS (place, one)").selectExpr(
        "one", "explode(slice(basket, place + 2, size(basket))) AS other"
    )


def _pairs_across_tiles(tiles: DataFrame) -> DataFrame:
    """Generate application pairs across a user's tiles, distributing the tile pairs over tasks.

    An explicit partition count stops AQE from coalescing small partitions before the explode.
    """
    num_partitions = int(tiles.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        tiles.where("tile > 0")
        .selectExpr(
            "user_id", "basket AS later", "explode(sequence(0, tile - 1)) AS tile"
        )
        .join(tiles, ["user_id", "tile"])
        .repartition(num_partitions, "tile", "later")
        .selectExpr("later", "explode(basket) AS here")
        .selectExpr("here", "explode(later) AS there")
        .selectExpr("least(here, there) AS one", "greatest(here, there) AS other")
    )


def shared_users(
    audiences: Audiences,
    at_least: int,
    tile_size: int = TILE_SIZE,
    threshold: Threshold = lambda shared_expr: "true",
) -> DataFrame:
    """Return application pairs with `at_least` shared users, each pair in ascending order.

    Up to `at_least - 1` wide users per application, those with the most tiles, are excluded from
    pair generation. A qualifying pair is still generated by its shared user with the fewest tiles,
    and the excluded users are then looked up for candidate pairs only. This is the prefix filter of
    Chaudhuri, Ganti and Kaushik, "A primitive operator for similarity joins in data cleaning", 2006.

    Pairs must also satisfy `threshold`. Those ruled out by audience size are pruned before the
    shuffle, and those that cannot qualify even with the excluded users are never materialized.
    """

    def overlap_filter_sql(shared_expr: str) -> str:
        return f"{shared_expr} >= {at_least} AND {threshold(f'({shared_expr})')}"

    members = audiences.members_of_large(at_least)
    wide_users = materialize(
        members.groupBy("user_id")
        .agg(*named(tiles=f"ceil(count(*) / {tile_size})"))
        .where("tiles > 1")
    )
    wide_members = materialize(join_lookup(members, wide_users, ["user_id"], "inner"))
    excluded_members = materialize(
        top_n_per_group(
            wide_members, ["application"], "tiles DESC, user_id", at_least - 1
        ).select(*MEMBER_KEY)
    )
    sizes = materialize(
        audiences.sizes.join(
            wide_members.groupBy("application").count(), "application", "left"
        ).selectExpr("application", "users", "coalesce(count, 0) AS wide_users")
    )
    single_tile_members, multi_tile_members = (
        join_lookup(rows, sizes, ["application"], "inner")
        for rows in (
            join_lookup(members, wide_users, ["user_id"], "anti"),
            wide_members.join(excluded_members, list(MEMBER_KEY), "anti"),
        )
    )
    tiles = _build_tiles(multi_tile_members, "pmod(xxhash64(application), tiles)")
    candidate_pairs = materialize(
        union_by_name(
            [
                _pairs_within_tiles(
                    union_by_name([_build_tiles(single_tile_members, "0L"), tiles])
                ),
                _pairs_across_tiles(tiles),
            ]
        )
        .selectExpr(
            *("one.application", "other.application AS other_application"),
            *("one.users", "other.users AS other_users"),
            f"least(one.wide_users, other.wide_users, {2 * (at_least - 1)}) AS uncounted",
        )
        .where(overlap_filter_sql("least(users, other_users)"))
        .groupBy(*PAIR_KEY, "users", "other_users", "uncounted")
        .agg(*named(shared_users="count(*)"))
        .where(overlap_filter_sql("shared_users + uncounted"))
    )
    first, second = PAIR_KEY
    pairs_to_verify = symmetrize_pairs(
        candidate_pairs.where("uncounted > 0").select(*PAIR_KEY)
    )
    excluded_counts = (
        join_lookup(pairs_to_verify, excluded_members, [first], "inner")
        .join(wide_members.withColumnRenamed(*PAIR_KEY), ["user_id", second], "semi")
        .groupBy(
            *named(
                **{
                    first: f"least({first}, {second})",
                    second: f"greatest({first}, {second})",
                }
            )
        )
        .agg(*named(found="count(DISTINCT user_id)"))
    )
    total_shared = "shared_users + coalesce(found, 0)"
    return (
        candidate_pairs.join(excluded_counts, list(PAIR_KEY), "left")
        .where(overlap_filter_sql(total_shared))
        .selectExpr(*PAIR_KEY, f"{total_shared} AS shared_users")
    )


def with_similarity(pairs: DataFrame, audiences: Audiences) -> DataFrame:
    """Add the audience sizes `users` and `other_users` and the `jaccard` similarity to pairs."""
    sizes = audiences.sizes.select("application", "users")
    pairs_with_sizes = join_lookup(pairs, sizes, ["application"])
    other_sizes = sizes.toDF("other_application", "other_users")
    return join_lookup(pairs_with_sizes, other_sizes, ["other_application"]).selectExpr(
        "*", "shared_users / (users + other_users - shared_users) AS jaccard"
    )


def limit_equivalent_applications(app_mapping: DataFrame, limit: int) -> DataFrame:
    """Keep the first `limit` applications per `leader` by name. The rest always rank below them."""
    return top_n_per_group(app_mapping, ["leader"], "application", limit).drop(
        "position"
    )
