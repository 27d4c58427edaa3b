"""Jobs that detect likely errors in risk labels. Rows are grouped without using their labels, by k-means or by
the nearest analyst-defined peer profile, and a label is suspect if it differs from its group's majority label.
"""

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame, Row, SparkSession
from pyspark.sql.functions import col, get, sqrt

from tabwright.functions.hashing import DEFAULT_SEED
from tabwright.functions.literals import array_literal
from tabwright.functions.numbers import rounded_ratio
from tabwright.operators.audit import (
    false_negative_counts,
    flag_suspect_labels,
    label_agreement,
    label_votes,
    rank_by_count,
)
from tabwright.plans.clusters import read_indicator_points, read_panel_points
from tabwright.runtime import (
    collect_bounded,
    run_in_parallel,
    materialize,
    create_small_dataframe,
)
from tabwright.sources.schemas import INDICATOR_MEASURES
from tabwright.sources.tables import write_outputs, read_table
from tabwright.spatial.kmeans import (
    KMeansFamily,
    fit_kmeans_from_centres,
    nearest_centre,
)
from tabwright.spatial.pca import PrincipalAxes
from tabwright.spatial.points import Points

MAX_PROFILES = 1000
AUDIT_COLUMNS = ("label", "cluster", "majority_label", "suspect", "pc1", "pc2")


@dataclass(frozen=True)
class PeerGroups:
    """Indicator samples and analyst-defined profiles, sorted by id, with profile centres scaled like the samples."""

    samples: Points
    profiles: list[Row]
    centres: np.ndarray

    @classmethod
    def read(cls, spark: SparkSession, source: str) -> "PeerGroups":
        samples, profiles = run_in_parallel(
            spark,
            lambda: read_indicator_points(spark, source),
            lambda: sorted(
                collect_bounded(
                    read_table(spark, source, "peer_profiles"),
                    MAX_PROFILES,
                    "peer profiles",
                )
            ),
        )
        scale = samples.preprocessor.scaler.scale_point
        return cls(
            samples,
            profiles,
            np.array([scale([row[m] for m in INDICATOR_MEASURES]) for row in profiles]),
        )

    def members(self) -> DataFrame:
        """Return each sample with the id and name of its nearest profile and the distance to it."""
        profiles = array_literal(
            [
                {"profile_id": row.profile_id, "profile_name": row.profile_name}
                for row in self.profiles
            ],
            "struct<profile_id: bigint, profile_name: string>",
        )
        return (
            self.samples.frame.withColumn(
                "nearest", nearest_centre(self.samples, self.centres)
            )
            .withColumn("profile", get(profiles, "nearest.number"))
            .select(
                "sample_id",
                "profile.*",
                sqrt("nearest.squared").alias("distance"),
                "label",
            )
        )


def indicator_nearest_profile(spark: SparkSession, source: str) -> DataFrame:
    """Assign each indicator sample to its nearest peer profile."""
    return PeerGroups.read(spark, source).members().drop("label")


def indicator_kmeans_from_profiles(spark: SparkSession, source: str) -> DataFrame:
    """Run k-means initialised from the peer profiles and return each cluster's size, inertia and centre."""
    groups = PeerGroups.read(spark, source)
    model = fit_kmeans_from_centres(groups.samples, groups.centres)
    unscale = groups.samples.preprocessor.scaler.unscale_point
    rows = [
        (profile.profile_id, int(size), float(inertia), *unscale(mean.tolist()))
        for profile, size, inertia, mean in zip(
            groups.profiles, model.sizes, model.inertias, model.means
        )
    ]
    measures_ddl = ", ".join(f"{name} double" for name in INDICATOR_MEASURES)
    return create_small_dataframe(
        spark, rows, f"profile_id bigint, n bigint, inertia double, {measures_ddl}"
    )


def profile_suspect_labels(spark: SparkSession, source: str) -> DataFrame:
    """Return the samples whose risk label differs from their peer group's majority label."""
    members_df = PeerGroups.read(spark, source).members()
    flagged_df = flag_suspect_labels(
        members_df,
        ["sample_id"],
        label_votes(members_df, "profile_id", "label"),
        "profile_id",
        "label",
    )
    return flagged_df.filter("suspect").select(
        "sample_id", "profile_id", "label", "majority_label", "majority_share"
    )


def profile_label_agreement(spark: SparkSession, source: str) -> DataFrame:
    """Compute each risk label's agreement rate with the peer group majority label."""
    return label_agreement(
        label_votes(PeerGroups.read(spark, source).members(), "profile_id", "label"),
        "label",
    )


def panel_label_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return panel rows with their cluster's majority label, a mismatch flag and PCA coordinates.

    Writes the label share and agreement reports, and the unit names ranked by false negatives: rows labelled
    at risk in a cluster whose majority is not.
    """
    flagged_df, reports = _audit_labels(read_panel_points(spark, source), seed)
    ranked_units_df = rank_by_count(
        false_negative_counts(flagged_df, "label", "majority_label", ["unidad"]),
        "unidad",
    )
    reports["false_negatives.csv"] = ranked_units_df.orderBy("position")
    reports["worst_unit.csv"] = ranked_units_df.filter(col("position") == 1).drop(
        "position"
    )
    write_outputs(spark, output, reports)
    return flagged_df.select("record_id", "unidad", *AUDIT_COLUMNS)


def indicator_label_audit(
    spark: SparkSession,
    source: str,
    output: str | None = None,
    *,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Return indicator samples with their cluster's majority label, a mismatch flag and PCA coordinates.

    Writes the label share and agreement reports, and the suspect rows for manual review.
    """
    flagged_df, reports = _audit_labels(read_indicator_points(spark, source), seed)
    audit_df = flagged_df.select("sample_id", *AUDIT_COLUMNS)
    write_outputs(
        spark, output, reports | {"suspects.parquet": audit_df.filter("suspect")}
    )
    return audit_df


def _audit_labels(points: Points, seed: int) -> tuple[DataFrame, dict[str, DataFrame]]:
    """Run k-means with k=2 and return the rows with audit columns, plus the reports common to all audits."""
    kmeans, pca = run_in_parallel(
        points.frame.sparkSession,
        lambda: KMeansFamily.fit(points, [2], seed=seed),
        lambda: PrincipalAxes.fit(points, 2),
    )
    clustered_df = points.frame.select(
        "*", kmeans.cluster(2).alias("cluster"), *pca.coordinates()
    )
    votes_df = materialize(label_votes(clustered_df, "cluster", "label"))
    agreement_df = label_agreement(votes_df, "label").withColumns(
        {
            "pct": rounded_ratio("n_agree", "n", digits=2, percent=True),
            "n_suspects": col("n") - col("n_agree"),
        }
    )
    reports = {
        "label_shares.csv": votes_df.select("cluster", "label", "n", "share"),
        "label_agreement.csv": agreement_df,
    }
    return (
        flag_suspect_labels(clustered_df, points.keys, votes_df, "cluster", "label"),
        reports,
    )


JOBS = (
    indicator_nearest_profile,
    indicator_kmeans_from_profiles,
    profile_suspect_labels,
    profile_label_agreement,
    panel_label_audit,
    indicator_label_audit,
)
