"""Reusable model preprocessing: scaled numeric features followed by one-hot encoded categorical features."""

import json
from collections.abc import Callable, Sequence
from dataclasses import asdict, dataclass
from itertools import accumulate, pairwise

from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, concat, lit, when

from tabwright.operators.joins import Lookup
from tabwright.operators.relational import union_all
from tabwright.operators.scaling import Scaler, ColumnScaling, fit_standard_scaler
from tabwright.operators.vocabulary import (
    InlineVocabulary,
    TableVocabulary,
    Vocabulary,
    learn_vocabularies,
)
from tabwright.runtime import (
    SizeLimitExceededError,
    run_in_parallel,
    create_small_dataframe,
)
from tabwright.sources.storage import Location

MAX_DENSE_WIDTH = 4096


@dataclass(frozen=True)
class Preprocessor:
    """A fitted scaler and vocabularies that map each feature to a position in the feature vector.

    Categorical encodings are sparse: each row stores its value's position instead of one column per value.
    ``drop_first`` omits each vocabulary's first value, and ``missing`` is the fill value for null categories.
    """

    scaler: Scaler
    vocabularies: dict[str, Vocabulary]
    drop_first: bool = False
    missing: str | None = None

    @classmethod
    def fit(
        cls,
        df: DataFrame,
        numeric_cols: Sequence[str],
        categorical_cols: Sequence[str] = (),
        fit_scaler: Callable[[DataFrame, Sequence[str]], Scaler] = fit_standard_scaler,
        drop_first: bool = False,
        missing: str | None = None,
    ) -> "Preprocessor":
        """Fit the scaler and vocabularies on ``df``. Pass only training rows to avoid data leakage."""
        if not categorical_cols:
            return cls(fit_scaler(df, numeric_cols), {})
        categories_df = df.select(
            *[_category(name, missing).alias(name) for name in categorical_cols]
        )
        fitted = run_in_parallel(
            df.sparkSession,
            lambda: fit_scaler(df, numeric_cols),
            lambda: learn_vocabularies(categories_df),
        )
        return cls(*fitted, drop_first, missing)

    @property
    def position_columns(self) -> list[str]:
        return [f"{name}_position" for name in self.vocabularies]

    @property
    def width(self) -> int:
        """The number of features."""
        return self._block_starts()[-1]

    def dense_width(self) -> int:
        """Return the width, enforcing the limit for models that use dense rows or a pairwise feature matrix."""
        if self.width > MAX_DENSE_WIDTH:
            raise SizeLimitExceededError(
                f"{self.width} features exceed {MAX_DENSE_WIDTH}; group rare categories or use binary codes."
            )
        return self.width

    def transform(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add numeric ``<name>_scaled`` and categorical ``<name>_position`` (null if dropped or unseen) columns."""
        df = self.scaler.transform(df)
        for (name, vocabulary), start in zip(
            self.vocabularies.items(), self._block_starts()
        ):
            output_col = f"{name}_position"
            df = vocabulary.encode(df, keys, _category(name, self.missing), output_col)
            df = df.withColumn(output_col, self._position(col(output_col), start))
        return df

    def vectorize(self, df: DataFrame, keys: Sequence[str]) -> DataFrame:
        """Add the ``features`` vector for MLlib estimators. It is sparse, so no width limit applies."""
        encoded_df = self.transform(df, keys)
        one_hot_cols = {}
        for name, (start, stop) in zip(
            self.position_columns, pairwise(self._block_starts())
        ):
            if size := stop - start:
                # Null positions map to the last level, which the encoder drops. Level metadata avoids an extra scan.
                level_metadata = {"ml_attr": {"type": "nominal", "num_vals": size + 1}}
                level = coalesce(col(name) - start, lit(size))
                encoded_df = encoded_df.withColumn(name, level).withMetadata(
                    name, level_metadata
                )
                one_hot_cols[name] = f"{name}_flags"
        if one_hot_cols:
            encoder = OneHotEncoder(
                inputCols=list(one_hot_cols), outputCols=list(one_hot_cols.values())
            )
            encoded_df = encoder.fit(encoded_df).transform(encoded_df)
        input_cols = [*self.scaler.outputs, *one_hot_cols.values()]
        assembled_df = VectorAssembler(
            inputCols=input_cols, outputCol="features", handleInvalid="keep"
        ).transform(encoded_df)
        # Keep only the size metadata so that tree models treat one-hot features as continuous.
        features_col = col("features").alias(
            "features", metadata={"ml_attr": {"num_attrs": self.width}}
        )
        return assembled_df.select(*df.columns, features_col)

    def features(self, spark: SparkSession) -> DataFrame:
        """Return (position, feature, centre, scale) per feature. One-hot features are named ``<column>_<value>``."""
        numeric_rows = [
            (i, name, scaling.centre, scaling.scale)
            for i, (name, scaling) in enumerate(self.scaler.columns.items())
        ]
        categorical_dfs = [
            vocabulary.table(spark).select(
                self._position(col("code"), start).alias("position"),
                concat(lit(f"{name}_"), coalesce("value", lit("(null)"))).alias(
                    "feature"
                ),
            )
            for (name, vocabulary), start in zip(
                self.vocabularies.items(), self._block_starts()
            )
        ]
        numeric_df = create_small_dataframe(
            spark,
            numeric_rows,
            "position int, feature string, centre double, scale double",
        )
        return union_all(numeric_df, *categorical_dfs).filter(
            col("position").isNotNull()
        )

    def save(self, directory: Location) -> None:
        """Write the settings as JSON and any table-backed vocabularies as Parquet in the same directory."""
        vocabularies = {}
        for name, vocabulary in self.vocabularies.items():
            if isinstance(vocabulary, InlineVocabulary):
                vocabularies[name] = {"values": vocabulary.values}
            else:
                vocabularies[name] = {"table": f"{name}.parquet"}
                vocabulary.table(directory.spark).write.parquet(
                    (directory / f"{name}.parquet").path
                )
        settings = {
            "scalings": {
                name: asdict(scaling) for name, scaling in self.scaler.columns.items()
            },
            "vocabularies": vocabularies,
            "drop_first": self.drop_first,
            "missing": self.missing,
        }
        (directory / "preprocessor.json").write_text(json.dumps(settings, indent=2))

    @classmethod
    def load(cls, directory: Location) -> "Preprocessor":
        """Load a preprocessor written by :meth:`save`."""
        settings = json.loads((directory / "preprocessor.json").read_text())

        def load_vocabulary(name: str, spec: dict) -> Vocabulary:
            if "values" in spec:
                return InlineVocabulary(tuple(spec["values"]))
            return TableVocabulary(
                Lookup.of(
                    directory.spark.read.parquet((directory / spec["table"]).path)
                )
            )

        return cls(
            Scaler(
                {
                    name: ColumnScaling(**scaling)
                    for name, scaling in settings["scalings"].items()
                }
            ),
            {
                name: load_vocabulary(name, spec)
                for name, spec in settings["vocabularies"].items()
            },
            settings["drop_first"],
            settings["missing"],
        )

    def _block_starts(self) -> list[int]:
        widths = [
            max(0, vocabulary.size - self.drop_first)
            for vocabulary in self.vocabularies.values()
        ]
        return list(accumulate(widths, initial=len(self.scaler.columns)))

    def _position(self, code: Column, start: int) -> Column:
        return when(code > 0, code + (start - 1)) if self.drop_first else code + start


def _category(name: str, missing: str | None) -> Column:
    string_value = col(name).cast("string")
    return string_value if missing is None else coalesce(string_value, lit(missing))
