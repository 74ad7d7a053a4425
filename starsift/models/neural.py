"""Pretrained neural sentence encoders, run as batch inference inside tasks."""

from collections.abc import Callable, Sequence
from functools import cached_property

import numpy as np
import pyarrow as pa
from pyspark.sql import SparkSession

from starsift.operators.encoding import Encoder

TextModel = Callable[[list[str]], np.ndarray]

_MAX_MODEL_BYTES = 1 << 30
_WINDOWS_PER_CALL = 32


class ModelEncoder(Encoder):
    """Runs any model that maps a list of texts to a matrix with one row per text.

    ``load_model`` is called once per task, so the model itself need not be picklable. Texts are
    deduplicated within each Arrow batch and passed to the model at most ``batch_size`` at a time.
    """

    is_costly = True

    def __init__(
        self,
        load_model: Callable[[], TextModel],
        dimensions: int,
        batch_size: int = 512,
    ):
        self.dimensions = dimensions
        self._batch_size = batch_size
        self._load_model = load_model

    def __getstate__(self) -> dict:
        return {name: value for name, value in vars(self).items() if name != "_model"}

    @cached_property
    def _model(self) -> TextModel:
        return self._load_model()

    def encode(self, prepared: pa.Array) -> np.ndarray:
        dict_array = prepared.dictionary_encode()
        texts = dict_array.dictionary.to_pylist()
        # The extra last row stays NaN and is used for null inputs.
        matrix = np.full((len(texts) + 1, self.dimensions), np.nan)
        for start in range(0, len(texts), self._batch_size):
            batch = texts[start : start + self._batch_size]
            vectors = np.asarray(self._model(batch))
            if vectors.shape != (len(batch), self.dimensions):
                raise ValueError(
                    f"expected {self.dimensions} numbers each, got {vectors.shape}"
                )
            matrix[start : start + len(batch)] = vectors
        return matrix[dict_array.indices.fill_null(len(texts)).to_numpy()]


class WindowedModel:
    """Embeds texts of any length using a network with a limited sequence length.

    Each text is split into token windows and embedded as the length-weighted mean of their vectors.
    ``network`` maps padded token ids and an attention mask to one vector per window or per token.
    """

    def __init__(
        self,
        tokenizer,
        network: Callable[[np.ndarray, np.ndarray], np.ndarray],
        dimensions: int,
        window: int,
    ):
        tokenizer.no_padding()
        tokenizer.no_truncation()
        self._tokenizer = tokenizer
        self._network = network
        self._dimensions = dimensions
        self._room = window - tokenizer.num_special_tokens_to_add(False)

    def __call__(self, texts: list[str]) -> np.ndarray:
        windows = [
            (row, ids) for row, text in enumerate(texts) for ids in self._windows(text)
        ]
        # Batch windows of similar length together to minimize padding.
        windows.sort(key=lambda window: len(window[1]))
        sums = np.zeros((len(texts), self._dimensions))
        lengths = np.zeros(len(texts))
        for start in range(0, len(windows), _WINDOWS_PER_CALL):
            row_indices, ids = zip(*windows[start : start + _WINDOWS_PER_CALL])
            for row, window, vector in zip(row_indices, ids, self._embed(ids)):
                sums[row] += len(window) * vector
                lengths[row] += len(window)
        return sums / np.where(lengths > 0, lengths, np.nan)[:, None]

    def _windows(self, text: str) -> list[list[int]]:
        encoding = self._tokenizer.encode(text, add_special_tokens=False)
        if len(encoding) == 0:
            return []
        encoding.truncate(self._room)
        encoding = self._tokenizer.post_process(encoding)
        return [chunk.ids for chunk in (encoding, *encoding.overflowing)]

    def _embed(self, windows: Sequence[list[int]]) -> np.ndarray:
        lengths = np.array([len(window) for window in windows])
        mask = np.arange(lengths.max()) < lengths[:, None]
        ids = np.zeros(mask.shape, dtype=np.int64)
        ids[mask] = np.concatenate(windows)
        output = self._network(ids, mask.astype(np.int64))
        if output.ndim == 2:
            return output
        return (output * mask[:, :, None]).sum(axis=1) / lengths[:, None]


def load_onnx_encoder(
    spark: SparkSession, model_dir: str, dimensions: int = 512, window: int = 256
) -> ModelEncoder:
    """Load an encoder from a directory containing ``model.onnx`` and ``tokenizer.json``.

    The network takes ``input_ids``, ``attention_mask`` and optionally ``token_type_ids``, as
    exported transformer encoders do. Executors need the ``neural`` extra installed.
    """
    broadcast_files = spark.sparkContext.broadcast(
        [
            _read_bytes(spark, f"{model_dir}/{name}")
            for name in ("model.onnx", "tokenizer.json")
        ]
    )
    n_threads = int(spark.conf.get("spark.task.cpus", "1"))

    def load_model() -> TextModel:
        import onnxruntime
        from tokenizers import Tokenizer

        model_bytes, tokenizer_bytes = broadcast_files.value
        options = onnxruntime.SessionOptions()
        options.intra_op_num_threads = n_threads
        session = onnxruntime.InferenceSession(
            model_bytes, options, providers=["CPUExecutionProvider"]
        )
        input_names = [model_input.name for model_input in session.get_inputs()]

        def run_inference(ids: np.ndarray, mask: np.ndarray) -> np.ndarray:
            feed = {
                "input_ids": ids,
                "attention_mask": mask,
                "token_type_ids": np.zeros_like(ids),
            }
            return session.run(None, {name: feed[name] for name in input_names})[0]

        return WindowedModel(
            Tokenizer.from_buffer(tokenizer_bytes), run_inference, dimensions, window
        )

    return ModelEncoder(load_model, dimensions)


def _read_bytes(spark: SparkSession, path: str) -> bytes:
    file_df = spark.read.format("binaryFile").load(path)
    if file_df.select("length").first().length > _MAX_MODEL_BYTES:
        raise ValueError(
            f"{path} is too large to broadcast; load it in a ModelEncoder instead"
        )
    return bytes(file_df.select("content").first().content)
