"""SentencePiece encoding and decoding as column functions. Neither needs a shuffle."""

from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column

from mapfolio.llm.batches import cache_per_worker, sliced_udf
from mapfolio.llm.piece_model import PieceModel


class SentencePieceTokenizer:
    """Tokenizer whose model file is read once on the driver and sent to the executors."""

    def __init__(self, model_path: str):
        self._model = cache_per_worker(PieceModel, Path(model_path).read_bytes())

    def encode(self, text: Column) -> Column:
        """Encode the full text as token ids, without BOS or EOS. Null or empty text has no ids."""
        get_model = self._model

        def encode_pieces(texts: pa.Array) -> pa.Array:
            return get_model().encode(texts)

        return sliced_udf(encode_pieces, "array<int>")(text.cast("binary"))

    def decode(self, ids: Column) -> Column:
        """Decode token ids to text, as normalised by the model. Null decodes to an empty string.

        The word boundary marker U+2581 is always decoded as a space.
        """
        get_model = self._model

        def decode_pieces(id_lists: pa.Array) -> pa.Array:
            return get_model().decode(id_lists)

        return sliced_udf(decode_pieces, "string")(ids)

    def round_trip(self, text: Column) -> Column:
        """Encode and decode in one Python worker, returning a struct of ``ids`` and ``decoded``."""
        get_model = self._model

        def encode_and_decode(texts: pa.Array) -> pa.Array:
            ids = get_model().encode(texts)
            return pa.StructArray.from_arrays(
                [ids, get_model().decode(ids)], ["ids", "decoded"]
            )

        return_type = "struct<ids: array<int>, decoded: string>"
        return sliced_udf(encode_and_decode, return_type)(text.cast("binary"))
