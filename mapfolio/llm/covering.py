"""Perfect binary codes as anchors: each word is within the radius of exactly one codeword."""

from itertools import combinations
from math import comb
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def hamming_ball(length: int, radius: int) -> np.ndarray:
    """Return all masks of ``length`` bits with at most ``radius`` bits set."""
    bits = [1 << pos for pos in range(length)]
    masks = (
        sum(subset)
        for weight in range(radius + 1)
        for subset in combinations(bits, weight)
    )
    return np.fromiter(masks, np.uint64).view(np.int64)


class CoveringCode(NamedTuple):
    """A cyclic code on the low ``length`` bits of a word: the multiples of ``generator``."""

    length: int
    radius: int
    generator: int

    @property
    def check_bits(self) -> int:
        return self.generator.bit_length() - 1

    def share_per_anchor(self, distance: int) -> float:
        """Return the fraction of uniformly distributed words replicated to each anchor."""
        ball_size = sum(
            comb(self.length, weight) for weight in range(self.radius + distance + 1)
        )
        return ball_size / 2**self.length

    def covered_bits(self, word: Column) -> Column:
        return word.bitwiseAND((1 << self.length) - 1)

    def syndromes(self, words: np.ndarray) -> np.ndarray:
        """Return remainders modulo the generator, equal for words that differ by a codeword."""
        for pos in range(self.length - 1, self.check_bits - 1, -1):
            words = words ^ ((words >> pos) & 1) * (
                self.generator << (pos - self.check_bits)
            )
        return words

    def replicate(self, words: DataFrame, column: str, distance: int) -> DataFrame:
        """Replicate each word to every ``anchor`` within ``radius + distance`` bits of it.

        ``home`` flags the unique anchor within the radius. By the triangle inequality, a word's
        home anchor also receives every word that differs from it in at most ``distance`` bits.
        """
        word, syndrome = F.col(column), F.lit(0)
        for pos, remainder in enumerate(
            self.syndromes(1 << np.arange(self.length)).tolist()
        ):
            syndrome = syndrome.bitwiseXOR(F.getbit(word, F.lit(pos)) * remainder)
        # The offset lookup table depends only on the code and the distance, not on the data.
        offsets = hamming_ball(self.length, self.radius + distance)
        lookup_table = pa.table(
            {"syndrome": self.syndromes(offsets), "offset": offsets}
        )
        replicated = words.select(word, syndrome.cast("long").alias("syndrome")).join(
            F.broadcast(words.sparkSession.createDataFrame(lookup_table)), "syndrome"
        )
        return replicated.select(
            word,
            self.covered_bits(word).bitwiseXOR(F.col("offset")).alias("anchor"),
            (F.bit_count("offset") <= self.radius).alias("home"),
        )


# Length, covering radius and generator polynomial of the binary Golay code and two Hamming codes.
# At distance 2, replication factors are about 22, 156 and 652; higher factors give smaller groups.
GOLAY_23 = CoveringCode(23, 3, 0b110001110101)
HAMMING_31 = CoveringCode(31, 1, 0b100101)
HAMMING_63 = CoveringCode(63, 1, 0b1000011)


def select_covering_code(
    num_words: int, distance: int, group_size: int
) -> CoveringCode:
    """Pick the code with the least replication and up to about ``group_size`` words per anchor."""
    for code in (GOLAY_23, HAMMING_31):
        if num_words * code.share_per_anchor(distance) <= group_size:
            return code
    return HAMMING_63
