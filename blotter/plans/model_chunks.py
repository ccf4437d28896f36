"""Chunk cleaned mail into token windows for multiple language models in a single run."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial, reduce

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, lit

from blotter.functions.tokens import (
    DEFAULT_WINDOWS,
    MODEL_VOCABULARIES,
    Vocabulary,
    Windows,
    load_encoder,
)
from blotter.operators.chunking import chunk_tokens
from blotter.operators.mail import cleaned_bodies
from blotter.session import run_concurrently
from blotter.sources.csv_folders import read_csv, write_csv
from blotter.sources.tables import read_text_table
from blotter.workspace import materialize, scratch_folder

logger = logging.getLogger(__name__)

_SCHEMA = "message_id bigint, chunk_index int, n_tokens int, chunk_text string"


def export_model_chunks(
    messages: DataFrame,
    output_dir: str,
    models: Sequence[str],
    vocabularies: Mapping[str, Vocabulary] = MODEL_VOCABULARIES,
    windows: Windows = DEFAULT_WINDOWS,
) -> dict[str, int]:
    """Overwrite each model's CSV chunk directory under ``output_dir`` and return the chunk count per model.

    Bodies are cleaned once and reused for all models. Raises ``ValueError`` before writing anything if a
    model is missing from ``vocabularies`` or its vocabulary can't be loaded.
    """
    if not models or not set(models) <= set(vocabularies):
        raise ValueError(
            f"The models must be among {sorted(vocabularies)}, not {list(models)}"
        )
    for model in models:
        try:
            load_encoder(vocabularies[model])
        except (OSError, ValueError) as error:
            raise ValueError(
                f"The vocabulary {vocabularies[model].name} of the model {model} can't be loaded"
            ) from error
    cleaned = materialize(
        cleaned_bodies(messages).select("message_id", "cleaned_body"), "cleaned_bodies"
    )

    def write_chunks(chunks: DataFrame, model: str) -> int:
        observation = Observation()
        write_csv(
            chunks.drop("token_start").observe(observation, count("*").alias("rows")),
            _folder(output_dir, model),
        )
        return observation.get["rows"]

    chunks_by_model = {
        model: chunk_tokens(cleaned, "cleaned_body", windows, vocabularies[model])
        for model in models
    }
    export_tasks = {
        model: partial(write_chunks, df, model) for model, df in chunks_by_model.items()
    }
    chunk_counts = run_concurrently(messages.sparkSession, **export_tasks)
    logger.info("Chunks per model: %s", chunk_counts)
    return chunk_counts


def read_model_chunks(
    spark: SparkSession, output_dir: str, models: Sequence[str]
) -> DataFrame:
    """Read and union the chunks written by ``export_model_chunks``, adding a ``model_name`` column."""
    model_dfs = (
        read_csv(spark, _folder(output_dir, m), _SCHEMA).select(
            lit(m).alias("model_name"), "*"
        )
        for m in models
    )
    return reduce(DataFrame.union, model_dfs)


def _folder(output_dir: str, model: str) -> str:
    """Return a model's output path, hex-escaping special characters since names may contain slashes and colons."""
    escaped_name = "".join(
        char if char.isalnum() or char in "-." else f"_{ord(char):x}_" for char in model
    )
    return f"{output_dir}/model-{escaped_name}"


def chunk_for_models(
    spark: SparkSession,
    data_dir: str,
    models: Sequence[str] = tuple(MODEL_VOCABULARIES),
) -> DataFrame:
    """Split every cleaned message into overlapping token windows using each model's tokenizer."""
    output_dir = scratch_folder(spark, "model_chunks")
    export_model_chunks(
        read_text_table(spark, data_dir, "mail_messages"), output_dir, models
    )
    return read_model_chunks(spark, output_dir, models)
