"""Run a corpus job from the command line: ``python -m matchform.llm JOB DATA_DIR``."""

from matchform.__main__ import main
from matchform.llm import (
    decontamination,
    language_id,
    line_dedup,
    lm_scoring,
    packing,
    prefix_trie,
    quality_classifier,
    quality_rules,
    simhash,
    substring_dedup,
    token_counts,
    toxicity,
    vector_codes,
)

JOB_MODULES = [
    toxicity,
    quality_rules,
    quality_classifier,
    language_id,
    lm_scoring,
    line_dedup,
    substring_dedup,
    simhash,
    decontamination,
    token_counts,
    packing,
    prefix_trie,
    vector_codes,
]

if __name__ == "__main__":
    main(modules=JOB_MODULES)
