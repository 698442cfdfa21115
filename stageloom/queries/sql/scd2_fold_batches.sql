WITH RECURSIVE
-- include: all_batches
