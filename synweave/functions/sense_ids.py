"""Packed sense ids: an interchange format encoding a word id and a sense number in one integer.

Induction itself numbers senses without this format, so it has no limit on senses per word.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

SENSES_PER_WORD = 1000


def fits_packed_id(sense_no: Column) -> Column:
    """Check whether the sense number can be packed without colliding with another word's ids."""
    return sense_no.between(0, SENSES_PER_WORD - 1)


def pack_sense_id(word_id: Column, sense_no: Column) -> Column:
    """Return the packed id, or null if the sense number is out of range."""
    return F.when(fits_packed_id(sense_no), word_id * SENSES_PER_WORD + sense_no)


def extract_sense_no(sense_id: Column) -> Column:
    return F.pmod(sense_id, F.lit(SENSES_PER_WORD)).cast("int")


def extract_word_id(sense_id: Column) -> Column:
    """Floor-divide the packed id by 1000, using integer arithmetic to keep large ids exact."""
    return F.call_function(
        "div", sense_id - extract_sense_no(sense_id), F.lit(SENSES_PER_WORD)
    )
