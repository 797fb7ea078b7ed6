"""Operators that prepare text corpora for training language models. Nothing else in the library depends on them.

Documents have the columns `doc_id` (an integer) and `text`; some operators also read `lang` or `source`. Most
operators scan their input more than once, so pass a materialised table or a cheap projection of one.
"""
