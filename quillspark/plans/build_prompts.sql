-- build_prompts: default hook keeps the input
SELECT prompt_id, input_dimension AS prompt FROM prompt_inputs
