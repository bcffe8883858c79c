"""Model bundles (directories of model tables that load only when complete) and the pointer to the deployed bundle."""

from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

from riskloom.schema import MissingInputError
from riskloom.sources import files


def is_bundle(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/bundle.json")


def is_complete(spark: SparkSession, folder: str) -> bool:
    return (
        is_bundle(spark, folder)
        and files.read_json(spark, f"{folder}/bundle.json")["complete"]
    )


@contextmanager
def writing(spark: SparkSession, folder: str) -> Iterator[None]:
    """Mark ``folder`` as an incomplete bundle, which cannot be loaded, until the ``with`` block exits without error."""
    files.write_json(spark, f"{folder}/bundle.json", {"complete": False})
    yield
    files.write_json(spark, f"{folder}/bundle.json", {"complete": True})


def _require_complete(spark: SparkSession, folder: str) -> None:
    if not is_complete(spark, folder):
        raise MissingInputError(f"{folder} is not a complete model bundle")


def deploy(spark: SparkSession, bundle_dir: str, folder: str) -> None:
    """Atomically switch jobs that use ``folder`` to the models in ``bundle_dir``."""
    _require_complete(spark, bundle_dir)
    files.write_json(
        spark,
        f"{folder}/deployed.json",
        {"bundle": files.qualify_path(spark, bundle_dir)},
    )


def has_deployment(spark: SparkSession, folder: str) -> bool:
    return files.exists(spark, f"{folder}/deployed.json")


def resolve_model_dir(spark: SparkSession, folder: str) -> str:
    """Return the model table directory for ``folder``: its deployed bundle if it has one, otherwise ``folder`` itself."""
    if has_deployment(spark, folder):
        folder = files.read_json(spark, f"{folder}/deployed.json")["bundle"]
    elif not is_bundle(spark, folder):
        return folder
    _require_complete(spark, folder)
    return folder
