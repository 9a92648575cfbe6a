"""Loaders for pretrained sentiment models. A loader is sent to the executors and called there once per task."""

import json
import logging
import shutil
import threading
from functools import partial
from hashlib import sha256
from pathlib import Path
from tempfile import TemporaryDirectory

import numpy as np
from pyspark import SparkFiles
from pyspark.sql import SparkSession

from foreshock.operators.tone import ModelLoader, TextModel
from foreshock.stores.files import Location
from foreshock.workspace import new_scratch_path

log = logging.getLogger(__name__)

_DEFAULT_MAX_POSITIONS = 512
_distribution_lock = threading.Lock()


def _distribute_archive(source: Location) -> str:
    """Distribute a directory to the executors as an archive, once per session, and return its ``SparkFiles`` name.

    On a cluster, Spark can distribute single files from any file system, but rejects local or mounted directories.
    """
    spark = source.spark
    archive_name = f"model-{sha256(source.path.encode()).hexdigest()[:16]}.tar"
    if source.exists() and not Path(SparkFiles.get(archive_name)).exists():
        shared_archive = (
            Location(spark, new_scratch_path(spark, "text-model")) / archive_name
        )
        with TemporaryDirectory() as staging_dir:
            source.copy_to(Location(spark, f"file://{staging_dir}/files/model"))
            local_archive = shutil.make_archive(
                f"{staging_dir}/archive", "tar", f"{staging_dir}/files"
            )
            Location(spark, f"file://{local_archive}").copy_to(shared_archive)
        spark.sparkContext.addFile(shared_archive.path)
    return archive_name


def make_onnx_loader(spark: SparkSession, model_path: str) -> ModelLoader:
    """A loader for a text classifier exported as ``model.onnx``, ``tokenizer.json`` and ``config.json``.

    The folder is shipped to the executors, which need the packages ``onnxruntime`` and ``tokenizers``. A text of
    more tokens than the model has positions is read in parts, and takes the label that has the most tokens.
    """
    with _distribution_lock:
        archive_name = _distribute_archive(Location(spark, model_path))

    def load() -> TextModel:
        with TemporaryDirectory() as extract_dir:
            shutil.unpack_archive(
                SparkFiles.get(archive_name), extract_dir, filter="data"
            )
            return build_classifier(Path(extract_dir) / "model")

    def build_classifier(model_dir: Path) -> TextModel:
        import onnxruntime
        from tokenizers import Tokenizer

        config = json.loads((model_dir / "config.json").read_text(encoding="utf-8"))
        tokenizer = Tokenizer.from_file(str(model_dir / "tokenizer.json"))
        max_length = (tokenizer.truncation or {}).get(
            "max_length", _DEFAULT_MAX_POSITIONS
        )
        tokenizer.enable_truncation(
            min(max_length, config.get("max_position_embeddings", max_length))
        )
        tokenizer.enable_padding(pad_id=config.get("pad_token_id", 0))
        # Use a single thread, since Spark already runs one task per core.
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = 1
        session = onnxruntime.InferenceSession(str(model_dir / "model.onnx"), options)
        encoding_attrs = {
            "input_ids": "ids",
            "attention_mask": "attention_mask",
            "token_type_ids": "type_ids",
        }

        def classify(texts: list[str]) -> list[str]:
            chunks_by_text = [
                [encoding, *encoding.overflowing]
                for encoding in tokenizer.encode_batch(texts)
            ]
            chunks = [chunk for text_chunks in chunks_by_text for chunk in text_chunks]
            inputs = {
                model_input.name: np.array(
                    [
                        getattr(chunk, encoding_attrs[model_input.name])
                        for chunk in chunks
                    ],
                    np.int64,
                )
                for model_input in session.get_inputs()
            }
            logits = session.run(None, inputs)[0]
            text_indices = np.repeat(
                np.arange(len(texts)),
                [len(text_chunks) for text_chunks in chunks_by_text],
            )
            votes = np.zeros((len(texts), logits.shape[1]))
            np.add.at(
                votes,
                (text_indices, logits.argmax(axis=1)),
                [max(sum(chunk.attention_mask), 1) for chunk in chunks],
            )
            return [
                config["id2label"][str(label_id)] for label_id in votes.argmax(axis=1)
            ]

        # Smoke test: a model that cannot run inference should fail at load time rather than on every text.
        classify(["ready"])
        return classify

    return load


def validate_loader(
    spark: SparkSession, model: ModelLoader | str
) -> ModelLoader | None:
    """Test-load ``model``, a loader or an ONNX model directory, and return its loader. On failure, warn and return None."""
    loader = make_onnx_loader(spark, model) if isinstance(model, str) else model
    try:
        loader()
    except Exception as error:
        log.warning(
            "The sentiment model %s does not load: %s", model_name(model), error
        )
        return None
    return loader


def model_name(model: ModelLoader | str) -> str:
    """Return a model's identifier: its directory, or its loader's qualified name with any bound arguments."""
    if isinstance(model, str):
        return model
    if isinstance(model, partial):
        return f"{model_name(model.func)}{(*model.args, *model.keywords.items())}"
    func_or_class = model if hasattr(model, "__qualname__") else type(model)
    return f"{func_or_class.__module__}.{func_or_class.__qualname__}"
