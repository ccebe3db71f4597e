"""Production settings shared by the named queries and the corpus pipeline."""

from fraudlake.llm.dedup.order_minhash import SimilarityConfig
from fraudlake.llm.mixing import MixtureConfig

TOXICITY_THRESHOLD = 0.3
NEAR_DEDUP_CONFIG = SimilarityConfig(threshold=0.8, shingle_words=5)
REPEATED_WINDOW_WORDS = 20

SOURCE_WEIGHTS = (3, 1, 2)
MIXTURE_CONFIG = MixtureConfig(total_share=1.5, max_epochs=2)

SEQUENCE_TOKENS = 1024
# End-of-document token ids for packed sequences and token files.
SEQUENCE_END_ID, FILE_END_ID = 2, 0

# Find the top 20 neighbours of every 20th embedding, with components quantized in steps of 1/64.
QUERY_STRIDE = 20
NEIGHBOURS = 20
EMBEDDING_SCALE = 64
