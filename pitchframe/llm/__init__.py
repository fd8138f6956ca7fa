"""Operators that prepare text and embeddings as training data for language models.

Nothing else in the library depends on this package. See `README.md` in this directory for usage.
"""

from pitchframe.llm.bit_sliced import top_inner_products
from pitchframe.llm.cross_entropy import cross_entropy_difference
from pitchframe.llm.domains import fit_domain_classifier
from pitchframe.llm.hard_negatives import mine_hard_negatives
from pitchframe.llm.importance import importance_ranks, resample_towards
from pitchframe.llm.licenses import keep_licensed, scan_licenses
from pitchframe.llm.mixing import fit_mixture
from pitchframe.llm.personal_data import find_personal_data, redact_personal_data
from pitchframe.llm.quality import drop_low_quality, score_quality
from pitchframe.llm.sentence_pieces import decode_pieces, encode_pieces
from pitchframe.llm.sentence_spans import remove_repeated_spans
from pitchframe.llm.simhash import drop_near_duplicates, simhash_groups
from pitchframe.llm.subspace_join import near_duplicate_vectors
from pitchframe.llm.token_files import read_token_files, write_token_files

__all__ = [
    "cross_entropy_difference",
    "decode_pieces",
    "drop_low_quality",
    "drop_near_duplicates",
    "encode_pieces",
    "find_personal_data",
    "fit_domain_classifier",
    "fit_mixture",
    "importance_ranks",
    "keep_licensed",
    "mine_hard_negatives",
    "near_duplicate_vectors",
    "read_token_files",
    "redact_personal_data",
    "remove_repeated_spans",
    "resample_towards",
    "scan_licenses",
    "score_quality",
    "simhash_groups",
    "top_inner_products",
    "write_token_files",
]
