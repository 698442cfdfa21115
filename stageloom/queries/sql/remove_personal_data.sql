WITH
-- include: transformed_exports
FROM transformed
