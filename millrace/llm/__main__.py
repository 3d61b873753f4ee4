"""Run a corpus job from the command line: ``python -m millrace.llm JOB ARGUMENTS``."""

from millrace.__main__ import main
from millrace.llm.conversation_repair import repaired_conversations
from millrace.llm.exact_dedup import exact_duplicates
from millrace.llm.hard_negatives import hard_negatives
from millrace.llm.language import document_languages
from millrace.llm.mixing import source_mixture
from millrace.llm.near_dedup import near_duplicates
from millrace.llm.neighbours import nearest_embeddings
from millrace.llm.packing import packed_sequences
from millrace.llm.secret_scan import document_secrets
from millrace.llm.substring_dedup import trimmed_documents
from millrace.llm.tokens import token_shards
from millrace.llm.toxicity import document_toxicity
from millrace.llm.warc import archived_pages

JOBS = [
    archived_pages,
    document_languages,
    document_toxicity,
    document_secrets,
    repaired_conversations,
    exact_duplicates,
    near_duplicates,
    trimmed_documents,
    source_mixture,
    token_shards,
    packed_sequences,
    nearest_embeddings,
    hard_negatives,
]

if __name__ == "__main__":
    main(jobs={job.__name__: job for job in JOBS})
