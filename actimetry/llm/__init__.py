"""Preparing web text for language-model training.

Each module holds one operator as functions from DataFrames to a DataFrame:

* :mod:`.language_id` predicts the language of a text;
* :mod:`.simhash` groups texts whose fingerprints differ in a few bits;
* :mod:`.decontamination` finds benchmark passages inside documents;
* :mod:`.mixing` draws sources down or up to target shares;
* :mod:`.sharding` places documents in a tree of regions, racks and shards;
* :mod:`.url_reputation` filters pages by the reputation of their host;
* :mod:`.boilerplate` drops lines that a site repeats on many pages;
* :mod:`.main_text` extracts the article of a web page;
* :mod:`.toxicity` scores texts by their nearest labelled examples;
* :mod:`.quality_rules` judges texts by a table of thresholds;
* :mod:`.repeated_passages` removes long strings that occur more than once;
* :mod:`.fill_in_middle` rearranges texts for training to fill gaps;
* :mod:`.hard_negatives` finds embeddings that are easily taken for an anchor's own kind.

:mod:`.jobs` runs each of them over the tables of a folder.
"""
