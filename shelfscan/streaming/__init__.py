"""Tables maintained incrementally from streams with late, duplicate and out-of-order records.

Late data is never dropped, so there are no watermarks. Each sink commits a batch at most once, and a
stream restarted with the same output directory resumes from its checkpoint.
"""
