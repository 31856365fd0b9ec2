"""Feature encoding: category indexes, one-hot vectors, fixed-vocabulary
dummies, ordinal codes, explicit label orders, assembly, slot scaling and
random or keyed splits.

Anything learned from data (vocabularies, means, scales) is a Spark ML
estimator fitted on training rows, so the same fitted stages can be saved
and applied to other rows, batches or streams.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.feature import (
    Imputer,
    OneHotEncoder,
    StandardScaler,
    StringIndexer,
    StringIndexerModel,
    VectorAssembler,
    VectorSlicer,
)
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tablewright.functions.derive import keyed_split


def indexer(columns: Sequence[str], order: str = "frequencyDesc", invalid: str = "keep", suffix: str = "Indexed") -> StringIndexer:
    """One multi-column indexer. ``frequencyDesc`` breaks count ties alphabetically;
    ``keep`` sends null and unseen values to index k."""
    return StringIndexer(
        inputCols=list(columns),
        outputCols=[c + suffix for c in columns],
        stringOrderType=order,
        handleInvalid=invalid,
    )


def one_hot(columns: Sequence[str], suffix: str = "Vector", index_suffix: str = "Indexed") -> list:
    """Indexer and encoder stages giving k + 1 slots per column (last one for null or unseen)."""
    return [
        indexer(columns, suffix=index_suffix),
        OneHotEncoder(
            inputCols=[c + index_suffix for c in columns],
            outputCols=[c + suffix for c in columns],
            dropLast=False,
            handleInvalid="error",
        ),
    ]


def index_categories(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Add ``<col>Indexed`` (double) for each column, fitted on ``df``."""
    return indexer(columns).fit(df).transform(df)


def label_from_order(c: Column, order: Sequence[str], name: str) -> Column:
    """Position of the value in an explicit class order, as a double; any other
    value (or null) fails the job with an error that names the value."""
    out = None
    for i, v in enumerate(order):
        out = F.when(c == F.lit(v), F.lit(float(i))) if out is None else out.when(c == F.lit(v), F.lit(float(i)))
    message = F.concat(
        F.lit(f"{name}: value outside the class order {list(order)}: "), F.coalesce(c, F.lit("NULL"))
    )
    return out.otherwise(F.raise_error(message).cast("double"))


def label_indexer(column: str, order: Sequence[str], output: str = "label") -> StringIndexerModel:
    """A fitted-by-construction label indexer with an explicit class order."""
    return StringIndexerModel.from_labels(list(order), inputCol=column, outputCol=output, handleInvalid="error")


def dummy_columns(
    df: DataFrame, vocabularies: Mapping[str, Sequence[str]], keep: Sequence[str] = (), unknown: str = "error"
) -> DataFrame:
    """One 0.0/1.0 column ``<col>_<i>`` per vocabulary entry, in one projection.

    A value outside its vocabulary (or null) fails the job with an error naming
    it, or with ``unknown="zeros"`` leaves all dummies of its column at 0.
    """
    cols = [F.col(k) for k in keep]
    for name, vocab in vocabularies.items():
        c = F.col(f"`{name}`")
        known = F.lit(True) if unknown == "zeros" else F.coalesce(c.isin(list(vocab)), F.lit(False))
        error = F.raise_error(F.concat(F.lit(f"{name}: value outside the vocabulary: "), F.coalesce(c, F.lit("NULL"))))
        for i, v in enumerate(vocab):
            # The check sits in every dummy, so pruning unused dummies cannot drop it.
            dummy = F.when(~known, error.cast("double")).when(c == F.lit(v), F.lit(1.0)).otherwise(F.lit(0.0))
            cols.append(dummy.alias(f"{name}_{i}"))
    return df.select(*cols)


def ordinal_codes(df: DataFrame, columns: Sequence[str], suffix: str = "Bin") -> DataFrame:
    """Number each column's distinct non-null values 1, 2, ... in ascending text order; null stays null."""
    model = indexer(columns, order="alphabetAsc", invalid="keep", suffix="_idx").fit(df)
    out = model.transform(df)
    for c in columns:
        out = out.withColumn(c + suffix, F.when(F.col(c).isNotNull(), (F.col(c + "_idx") + 1).cast("int"))).drop(c + "_idx")
    return out


def assembler(numeric: Sequence[str], vectors: Sequence[str] = (), output: str = "features", invalid: str = "skip") -> VectorAssembler:
    """Numeric columns first, then category vectors; ``skip`` drops rows with a missing input."""
    return VectorAssembler(inputCols=list(numeric) + list(vectors), outputCol=output, handleInvalid=invalid)


def slice_and_scale(df: DataFrame, column: str, indices: Sequence[int], output: str = "scaled") -> DataFrame:
    """Pick vector slots and standardise them to zero mean and unit sample deviation
    (a slot with zero deviation becomes 0.0). Array columns are turned into vectors
    first. Rows without a vector are kept with a null result and do not count
    in the statistics."""
    present = df.where(F.col(column).isNotNull()).withColumn("_vec", array_to_vector(F.col(column)))
    stages = [
        VectorSlicer(inputCol="_vec", outputCol="_slots", indices=list(indices)),
        StandardScaler(inputCol="_slots", outputCol="_scaled", withMean=True, withStd=True),
    ]
    model = Pipeline(stages=stages).fit(present)
    scaled = model.transform(present).withColumn(output, vector_to_array(F.col("_scaled"))).drop("_vec", "_slots", "_scaled")
    missing = df.where(F.col(column).isNull()).withColumn(output, F.lit(None).cast("array<double>"))
    return scaled.unionByName(missing)


def feature_pipeline(
    categorical: Sequence[str],
    numeric: Sequence[str],
    impute: Sequence[str] = (),
    label: tuple[str, Sequence[str]] | None = None,
    invalid: str = "keep",
) -> Pipeline:
    """Indexing, one-hot encoding, mean imputation, assembly and (optionally)
    explicit-order label indexing as one estimator to fit on training rows."""
    stages: list = []
    if impute:
        stages.append(Imputer(strategy="mean", inputCols=list(impute), outputCols=[c + "_filled" for c in impute]))
    if categorical:
        stages += one_hot(categorical)
    nums = [c + "_filled" if c in impute else c for c in numeric]
    stages.append(assembler(nums, [c + "Vector" for c in categorical], invalid=invalid))
    if label:
        stages.append(label_indexer(label[0], label[1]))
    return Pipeline(stages=stages)


def with_keyed_split(df: DataFrame, key: str, seed: int = 9999) -> DataFrame:
    """Add ``split`` ('train'/'test') from a hash of ``key``."""
    return df.withColumn("split", keyed_split(F.col(key), seed))


def fit(pipeline: Pipeline, train: DataFrame) -> PipelineModel:
    return pipeline.fit(train)


def split_table(df: DataFrame, weights: Sequence[float], seed: int, key: str | None = None) -> list[DataFrame]:
    """Random split by weights. With ``key`` the split comes from a hash of the
    key, so it is the same for every rerun and partitioning; without it,
    ``randomSplit`` is used (stable only for the same partitioning)."""
    if key is None:
        return df.randomSplit(list(weights), seed=seed)
    from tablewright.functions.derive import split_hash

    total = float(sum(weights))
    bucket = split_hash(F.col(key), seed) % 10_000
    parts, lo = [], 0.0
    for i, w in enumerate(weights):
        hi = 10_000 if i == len(weights) - 1 else lo + 10_000 * w / total
        parts.append(df.where((bucket >= F.lit(lo)) & (bucket < F.lit(hi))))
        lo = hi
    return parts
